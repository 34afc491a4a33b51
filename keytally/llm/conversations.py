"""Repairs the turn structure of conversations by the cheapest edits.

A sound conversation opens with at most one system message and then alternates user
and assistant, ending with an assistant; it has no blank, repeated or cut-off
messages.  Each conversation is edited into that form: a message is kept (``K``),
given the role that fits (``R``), deleted (``D``), or an empty one is inserted (``I``).

The edits are found by iterative-deepening A*: a depth-first search that tries edits
in ASCII order under a cost bound, which rises until a path is accepted.  States that
failed under a bound are remembered, so none is searched twice.  The first accepted
path is the answer: the cheapest edits, and of equally cheap ones the ASCII-least.

Conversations are searched in blocks of ``BLOCK`` messages, from every role a block
may follow to every role it may end in, and the blocks are chained afterwards.  So no
task holds more than a block, however long the conversation.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.common import map_batches, running_offsets

#: Messages searched at once.
BLOCK = 64
#: What each edit costs, and what a cut-off message costs if it stays.
RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: The role initials that may follow: nothing yet, a system, a user or an assistant message.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Characters that are no text.
BLANK = " \t\n\v\f\r"


def cheapest_edits(messages: list[str], start: str = "", end: str | None = None) -> tuple[int, str] | None:
    """The cost and letters of the cheapest edits, the ASCII-least of equally cheap ones.

    ``messages`` has two characters for each message: its role's initial and its fault
    (``b`` blank, ``d`` repeated, ``t`` cut off, ``-`` none).  ``start`` is the initial
    of the message before.  Without ``end`` the conversation is complete after these
    edits; with it, they end in a message edit after which that initial is the last
    one.  None if that cannot be reached."""
    count = len(messages)
    least = _least_costs(messages, end)

    def search(at: int, last: str, cost: int) -> str | None:
        nonlocal above
        if (total := cost + least(at, last)) > bound:
            above = min(above, total)
            return None
        if at == count and (last == end if end is not None else last in ("", "a")):
            return ""
        if failed.get((at, last), inf) <= cost:
            return None
        if at < count:
            role, fault = messages[at]
            if (rest := search(at + 1, last, cost + DELETE)) is not None:
                return "D" + rest
        if at < count or end is None:
            if (rest := search(at, NEXT[last][-1], cost + INSERT)) is not None:
                return "I" + rest
        if at < count and fault not in "bd":
            stays = cost + (CUT_OFF if fault == "t" else 0)
            if role in NEXT[last] and (rest := search(at + 1, role, stays)) is not None:
                return "K" + rest
            if (rest := search(at + 1, NEXT[last][-1], stays + RELABEL)) is not None:
                return "R" + rest
        failed[at, last] = cost
        return None

    above = least(0, start)
    while above < inf:
        bound, above, failed = above, inf, {}
        if (found := search(0, start, 0)) is not None:
            return bound, found
    return None


def _least_costs(messages: list[str], end: str | None) -> Callable[[int, str], float]:
    """A lower bound for the cost of the messages from a position on, given the last initial."""
    count = len(messages)
    if end in ("", "s"):
        # Only deletions lead to these ends, but for the one system message that opens a conversation.
        return lambda at, last: inf if last not in ("", end) else DELETE * (count - at - (last != end))
    # Each faulty message costs a deletion.  Of two sound ones in a row whose roles may not
    # follow each other, one costs an edit or something goes between; pairs are counted
    # without overlap.
    faults, pairs, after, later = [0] * (count + 1), [0] * (count + 2), None, count
    for at in range(count - 1, -1, -1):
        role, fault = messages[at]
        faults[at], pairs[at] = faults[at + 1] + (fault != "-") * DELETE, pairs[at + 1]
        if fault == "-":
            if after is not None and after not in NEXT.get(role, ""):
                pairs[at] = max(pairs[at], 1 + pairs[later + 1])
            after, later = role, at
    return lambda at, last: faults[at] + pairs[at]


def _ways_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block the ways through it: start, end (null: complete), cost and edits."""
    for batch in batches:
        column = []
        for block, messages in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            # A block that is not full is its conversation's last.
            ends = [None] if len(messages) < BLOCK else list(NEXT)
            ways = [(start, end, cheapest_edits(messages, start, end)) for start in (NEXT if block else [""]) for end in ends]
            column.append([{"start": start, "end": end, "cost": way[0], "edits": way[1]} for start, end, way in ways if way])
        yield _with(batch, "ways", pa.array(column, _WAYS))


def _costs_after(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds what the rest of the conversation costs after each way; the last block comes first."""
    of, rest = None, {}
    for batch in batches:
        column = []
        for conversation, ways in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist()):
            if conversation != of:
                of, rest = conversation, {None: 0}
            after = [rest.get(way["end"]) for way in ways]
            column.append(after)
            rest = {}
            for way, cost in zip(ways, after):
                if cost is not None:
                    rest[way["start"]] = min(way["cost"] + cost, rest.get(way["start"], inf))
        yield _with(batch, "after", pa.array(column, pa.list_(pa.int64())))


def _chosen_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit on the cheapest way through each conversation's blocks."""
    of, last, step = None, "", 0
    for batch in batches:
        keys, out = [], {"step": [], "edit": [], "place": [], "new_role": [], "fault": []}
        for row in batch.to_pylist():
            if row["conversation"] != of:
                of, last, step = row["conversation"], "", 0
            ways = [
                (way["cost"] + after, way["edits"])
                for way, after in zip(row["ways"], row["after"])
                if way["start"] == last and after is not None
            ]
            place, messages = row["block"] * BLOCK, iter(row["messages"])
            for edit in min(ways)[1]:
                initial, fault = (None, None) if edit == "I" else next(messages)
                if edit != "D":
                    last = initial if edit == "K" else NEXT[last][-1]
                keys.append(of)
                out["step"].append(step)
                out["edit"].append(edit)
                out["place"].append(None if edit == "I" else place)
                out["new_role"].append(ROLES[last] if edit in "IR" else None)
                out["fault"].append(fault)
                place += edit != "I"
                step += 1
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()]
        columns = [pa.array(keys, batch.schema.field(0).type), *map(pa.array, out.values(), types)]
        yield pa.RecordBatch.from_arrays(columns, names=["conversation", *out])


_WAYS = pa.list_(pa.struct([("start", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("edits", pa.string())]))


def _with(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, name])


def repair_conversations(
    df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The edits that repair every conversation, in order: one row per message or insertion.

    Messages are taken by ``turn``, nulls first, and those of one turn by role and text.
    A message is at fault if it is blank, if its conversation had its role and text
    before, or if its text does not end in ``.``, ``!`` or ``?``, whichever holds first;
    blank and repeated ones are always deleted.

    Returns ``conversation``, ``step`` (from 0), ``edit`` (``D``, ``I``, ``K`` or ``R``),
    ``role`` and ``text`` after the edit (an inserted text is empty), and of the original
    message its ``turn``, ``old_role`` and ``fault`` (``b``, ``d``, ``t`` or ``-``).  Null
    roles and texts count as empty, messages without a conversation as one conversation;
    other columns of ``df`` are left out."""
    rows = df.select(
        F.struct(F.col(f"`{conversation}`").alias("id")).alias("conversation"),
        F.struct(
            F.col(f"`{turn}`").cast("long").alias("turn"),
            F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
            F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
        ).alias("message"),
        F.lit(1).alias("one"),
    )
    placed = running_offsets(rows, "conversation", "message", "one", "place")
    trimmed = F.rtrim(F.col("message.text"), F.lit(BLANK))
    slim = placed.select(
        "conversation",
        "place",
        # The length in front keeps role and text apart.
        F.md5(F.concat(F.length("message.role"), F.lit(":"), "message.role", "message.text").cast("binary")).alias("same"),
        F.rpad(F.substring("message.role", 1, 1), 1, " ").alias("initial"),
        F.when(trimmed == "", "b").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-").alias("fault"),
    )
    firsts = slim.groupBy("conversation", "same").agg(F.min("place").alias("place")).select("conversation", "place", F.lit(True).alias("new"))
    marked = slim.join(firsts, ["conversation", "place"], "left").withColumn(
        "fault", F.when(F.col("new").isNull() & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))
    )
    in_order = F.array_sort(F.collect_list(F.struct("place", F.concat("initial", "fault").alias("code"))))
    blocks = marked.groupBy("conversation", F.floor(F.col("place") / BLOCK).alias("block")).agg(in_order["code"].alias("messages"))
    # An empty block ends those whose last one is full.
    ends = (
        slim.groupBy("conversation").agg(F.count("*").alias("n")).where(F.col("n") % BLOCK == 0)
        .select("conversation", F.floor(F.col("n") / BLOCK).alias("block"), F.array().cast("array<string>").alias("messages"))
    )
    key = f"conversation struct<id:{df.schema[conversation].dataType.simpleString()}>"
    found = f"{key}, block long, messages array<string>, ways array<struct<start:string,end:string,cost:long,edits:string>>"
    ways = map_batches(blocks.unionAll(ends), _ways_through, found).repartition("conversation")
    # Both passes run where the blocks of a conversation are: first from its end, then from its start.
    costed = map_batches(ways.sortWithinPartitions("conversation", F.desc("block")), _costs_after, f"{found}, after array<long>")
    edits = map_batches(
        costed.sortWithinPartitions("conversation", "block"),
        _chosen_edits,
        f"{key}, step long, edit string, place long, new_role string, fault string",
    )
    return edits.join(placed.drop("one"), ["conversation", "place"], "left").select(
        F.col("conversation.id").alias("conversation"),
        "step",
        "edit",
        F.coalesce("new_role", "message.role").alias("role"),
        F.coalesce("message.text", F.lit("")).alias("text"),
        "message.turn",
        F.col("message.role").alias("old_role"),
        "fault",
    )


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``.

    ``gaps`` counts the turns missing between the first and the last, ``blank``,
    ``duplicate`` and ``truncated`` the messages with that fault, ``illegal`` the
    neighbours whose roles may not follow each other; ``cost`` and ``audit`` are those
    of the edits, and ``repaired_sha256`` is the digest of the repaired messages as
    ``role:text`` lines.  A digest needs its messages in order, so a conversation
    streams through one task, which holds only its audit."""
    key = edits.schema["conversation"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if now is None or row["conversation"] != now.conversation:
                    if now:
                        done.append(now.row())
                    now = _Summary(row["conversation"])
                now.add(row)
            yield pa.RecordBatch.from_pylist(done, schema=_summary_type(batch))
            last, done = batch, []
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], schema=_summary_type(last))

    ordered = edits.repartition("conversation").sortWithinPartitions("conversation", "step")
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    return map_batches(ordered, run, f"conversation {key}, {counts}, audit string, repaired_sha256 string")


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _summary_type(batch: pa.RecordBatch) -> pa.Schema:
    counts = [(name, pa.int64()) for name in _COUNTS]
    return pa.schema([batch.schema.field("conversation"), *counts, ("audit", pa.string()), ("repaired_sha256", pa.string())])


class _Summary:
    """Counts of one conversation, fed with its edits in order."""

    def __init__(self, conversation):
        self.conversation, self.audit, self.digest, self.lines = conversation, [], hashlib.sha256(), 0
        self.faults, self.illegal, self.cost = Counter(), 0, 0
        self.turns, self.first, self.turn, self.before = 0, None, None, None

    def add(self, row: dict) -> None:
        edit = row["edit"]
        self.audit.append(edit)
        self.cost += {"D": DELETE, "I": INSERT, "K": 0, "R": RELABEL}[edit] + (edit in "KR" and row["fault"] == "t") * CUT_OFF
        if edit != "D":
            self.digest.update(f"{chr(10) if self.lines else ''}{row['role']}:{row['text']}".encode())
            self.lines += 1
        if edit != "I":
            self.faults[row["fault"]] += 1
            if row["turn"] is not None and row["turn"] != self.turn:
                self.turn, self.turns = row["turn"], self.turns + 1
                self.first = row["turn"] if self.first is None else self.first
            initial = row["old_role"][:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial

    def row(self) -> dict:
        return {
            "conversation": self.conversation,
            "gaps": self.turn - self.first + 1 - self.turns if self.turns else 0,
            "blank": self.faults["b"],
            "duplicate": self.faults["d"],
            "truncated": self.faults["t"],
            "illegal": self.illegal,
            "cost": self.cost,
            "audit": "".join(self.audit),
            "repaired_sha256": self.digest.hexdigest(),
        }
