"""Credentials in whole texts: known patterns, and formats learned as automata.

Patterns find assigned passwords and tokens, access keys and long hex strings.
Further formats are learned from labelled example credentials, which are made up for
public formats and taken from the corpus itself for others: whatever follows a word like
"token" there is labelled by it.  The examples' prefix tree's states are merged wherever
their continuations are statistically alike, which leaves one probabilistic automaton per
format.  So a credential is also found where no such word stands before it.  In every long run of credential
characters, each place where a word starts is then scored by how much likelier a
format makes what follows than chance does: names, paths and addresses often run
into the credential.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import lru_cache
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.common import add_columns

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # a shorter run fails whole
#: Characters that a credential of a learned format has at least.
LEAST = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9_+/=.-]{{{LEAST},}}")
START = re.compile(r"(?<![A-Za-z0-9])[A-Za-z0-9]")
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "format")
SPANS = "array<struct<kind:string,start:int,end:int>>"

ALNUM = string.ascii_letters + string.digits
#: Public credential formats: fixed start, alphabet and length of the random rest.
FORMATS = {
    "code host token": ("ghp_", ALNUM, 36),
    "chat bot token": ("xoxb-", string.digits + "-" + ALNUM, 50),
    "map service key": ("AIza", ALNUM + "-_", 35),
    "payment key": ("sk_live_", ALNUM, 24),
    "mail service key": ("SG.", ALNUM + "-_.", 66),
    "package registry token": ("npm_", ALNUM, 36),
    "signed web token": ("eyJ", ALNUM + "-_.", 120),
}


#: Labelled credentials of a corpus that formats are learned from at most, those taken
#: for one format at most, and those that make a format at least.
LABELLED, TAUGHT, ALIKE = 5_000, 200, 20
#: Characters by which a format without a fixed start can still be told from long words.
HEXADECIMAL = re.compile(r"[0-9a-f]+|[0-9A-F]+")


def labelled_examples(each: int = 60) -> dict[str, list[str]]:
    """Made-up credentials of each public format, the same in every run."""
    rng = random.Random(7)
    return {n: [start + "".join(rng.choices(letters, k=size)) for _ in range(each)] for n, (start, letters, size) in FORMATS.items()}


class FormatAutomaton:
    """A probabilistic automaton over characters, inferred from example strings.

    States start as the examples' prefix tree.  Breadth first, each state is merged
    into the latest earlier one whose next characters and those after them are as
    frequent, within Hoeffding's bound; else it stays a state of its own."""

    def __init__(self, examples: list[str], alpha: float = 1e-4, least: int = LEAST):
        self.alpha, self.least = alpha, least
        self.next: list[dict[str, int]] = [{}]
        self.hits: list[dict[str, int]] = [{}]
        self.ends = [0]
        for example in examples:
            at = 0
            for c in example:
                self.hits[at][c] = self.hits[at].get(c, 0) + 1
                if c not in self.next[at]:
                    self.next[at][c] = len(self.next)
                    self.next.append({})
                    self.hits.append({})
                    self.ends.append(0)
                at = self.next[at][c]
            self.ends[at] += 1
        kept, queue = [0], [(0, c) for c in sorted(self.next[0])]
        while queue:
            parent, c = queue.pop(0)
            state = self.next[parent].get(c)
            if state is None or state in kept:
                continue
            twin = next((k for k in reversed(kept) if self.alike(k, state)), None)
            if twin is None:
                kept.append(state)
                queue += [(state, x) for x in sorted(self.next[state])]
            else:
                self.next[parent][c] = twin
                self.fold(twin, state)
                queue += [(k, x) for k in kept for x in sorted(self.next[k]) if self.next[k][x] not in kept and (k, x) not in queue]

    def total(self, state: int) -> int:
        return self.ends[state] + sum(self.hits[state].values())

    def alike(self, a: int, b: int, depth: int = 3) -> bool:
        """Whether two states continue alike for the next ``depth`` characters."""
        n, m = self.total(a), self.total(b)
        if not n or not m:
            return True
        bound = sqrt(0.5 * log(2 / self.alpha)) * (1 / sqrt(n) + 1 / sqrt(m))
        if abs(self.ends[a] / n - self.ends[b] / m) > bound:
            return False
        return all(
            abs(self.hits[a].get(c, 0) / n - self.hits[b].get(c, 0) / m) <= bound
            and (depth == 1 or c not in self.next[a] or c not in self.next[b] or self.alike(self.next[a][c], self.next[b][c], depth - 1))
            for c in {*self.hits[a], *self.hits[b]}
        )

    def fold(self, into: int, state: int) -> None:
        """Adds the counts of the tree under ``state`` to the automaton from ``into`` on."""
        stack = [(into, state)]
        while stack:
            a, b = stack.pop()
            self.ends[a] += self.ends[b]
            for c, n in self.hits[b].items():
                self.hits[a][c] = self.hits[a].get(c, 0) + n
                if c in self.next[a]:
                    stack.append((self.next[a][c], self.next[b][c]))
                else:
                    self.next[a][c] = self.next[b][c]

    def end(self, text: str, start: int, stop: int) -> int:
        """Where the credential of this format that begins at ``start`` ends, before ``stop``
        at the latest; ``start`` if none does.

        Its first ``LEAST`` characters decide, by how much likelier, in nats, this format
        makes them than even chances.  It goes on as long as the format knows the characters."""
        state, gain = 0, 0.0
        for at in range(start, stop):
            seen = self.hits[state].get(text[at], 0)
            if not seen:
                stop = at
                break
            if at < start + LEAST:
                gain += log(seen / self.total(state) * 66)
            elif gain < GAIN:
                return start
            state = self.next[state][text[at]]
        return stop if stop - start >= self.least and gain >= GAIN else start


@lru_cache(maxsize=1)
def formats() -> list[FormatAutomaton]:
    """The automata of a worker, learned once."""
    return [FormatAutomaton(examples) for examples in labelled_examples().values()]


def learn_formats(df: DataFrame, text: str = "text") -> list[FormatAutomaton]:
    """Automata of the formats that credentials labelled in the texts of ``df`` share.

    Labelled are values of ``LEAST`` characters or more, letters and digits among them, that
    follow a word such as "token".  ``LABELLED`` different ones are used at most, chosen by
    hash, the same in every run.  They are of one format if they begin with the same four
    characters or, without a common start, are hexadecimal numbers in the same case.  A
    format needs ``ALIKE`` examples, and what it finds is as long as the shortest at least."""
    pattern = F.lit(ASSIGN.pattern.replace("(?ai)", "(?i)"))
    values = F.explode(F.regexp_extract_all(text, pattern, F.lit(2)))
    known = df.select(values.alias("value")).where(
        (F.length("value") >= LEAST) & F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    )
    rows = known.distinct().orderBy(F.xxhash64("value"), "value").limit(LABELLED).collect()
    starts = Counter(r.value[:4] for r in rows)
    alike: dict[str, list[str]] = defaultdict(list)
    for r in rows:
        if starts[r.value[:4]] >= ALIKE:
            alike[r.value[:4]].append(r.value)
        elif HEXADECIMAL.fullmatch(r.value):
            alike["lower" if r.value.islower() else "upper"].append(r.value)
    return [FormatAutomaton(v[:TAUGHT], least=min(map(len, v))) for v in alike.values() if len(v) >= ALIKE]


#: Gain, in nats, from which a candidate counts as a credential: one chance in 3,000.
GAIN = 8.0


def find(text: str, learned: Sequence[FormatAutomaton] = ()) -> list[tuple[int, int, int]]:
    """All spans of a text as (start, kind's index, end), sorted; ``learned`` formats come
    beside the public ones."""
    found = []
    lower = text.lower()
    if any(w in lower for w in WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(text):
        stop = m.start() + len(m[0].rstrip("."))
        starts = [s.start() for s in START.finditer(text, m.start(), stop)]
        for f in (*formats(), *learned):
            end = 0
            for start in starts:
                # Within a credential, a later start of the same format has the same end.
                if start >= end and (end := f.end(text, start, stop)) > start:
                    if not any(s <= start and end <= e for s, _, e in found):
                        found.append((start, 3, end))
    return sorted(found)


def find_secrets(df: DataFrame, text: str = "text", out: str = "secrets") -> DataFrame:
    """Adds ``out``: every credential's kind, start and end (exclusive) in characters.

    Formats are also learned from the texts themselves.  Spans are sorted by start, then
    kind; kinds may overlap.  Null and empty texts have none."""
    at, learned = df.columns.index(text), learn_formats(df, text)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find(t or "", learned)] for t in batch.column(at).to_pylist()]
        return [pa.array(rows, spans)]

    return add_columns(df, make, f"`{out}` {SPANS}")


def redact(text: str, learned: Sequence[FormatAutomaton] = (), mark: str = "[secret]") -> str:
    """``text`` with every credential replaced by ``mark``; overlapping ones by a single mark."""
    parts, done = [], 0
    for start, _, end in find(text, learned):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:] if parts else text


def redact_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the credentials in ``text`` replaced by a mark; nulls stay null."""
    at, order, learned = df.columns.index(text), df.columns, learn_formats(df, text)

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([t and redact(t, learned) for t in batch.column(at).to_pylist()], pa.string())]

    return add_columns(df, make, f"`{text}` string").select(*[f"`{c}`" for c in order])
