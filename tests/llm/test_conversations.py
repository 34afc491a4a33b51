"""Conversation repair against a plain dynamic programme over whole conversations."""

import hashlib
import random
import re

from keytally.llm import conversations
from keytally.llm.conversations import NEXT, ROLES, cheapest_edits, repair_conversations, summarize_repairs

NEVER = (10**9, "")


def plain_edits(messages, start="", end=None):
    """Cheapest cost and ASCII-least edits from the last message back to the first."""
    best = {last: (0, "") if (last == end if end is not None else last in ("", "a")) else NEVER for last in NEXT}

    def with_inserts(best):
        for _ in NEXT:
            best = {last: min(way, _add(best[NEXT[last][-1]], 5, "I")) for last, way in best.items()}
        return best

    if end is None:
        best = with_inserts(best)
    for role, fault in reversed(messages):
        after, best = best, {}
        for last in NEXT:
            ways = [_add(after[last], 2, "D")]
            if fault not in "bd":
                stays = 5 * (fault == "t")
                ways.append(_add(after[NEXT[last][-1]], stays + 1, "R"))
                if role in NEXT[last]:
                    ways.append(_add(after[role], stays, "K"))
            best[last] = min(ways)
        best = with_inserts(best)
    return None if best[start] == NEVER else best[start]


def _add(way, cost, edit):
    return NEVER if way == NEVER else (way[0] + cost, edit + way[1])


def test_search_finds_the_cheapest_and_least_edits():
    rng = random.Random(1)
    for _ in range(4000):
        messages = [rng.choice("uuuaaas ") + rng.choice("---bdt") for _ in range(rng.randint(0, 9))]
        start, end = rng.choice(list(NEXT)), rng.choice([None, *NEXT]) if messages else None
        assert cheapest_edits(messages, start, end) == plain_edits(messages, start, end), (messages, start, end)


def expected(rows):
    """Summary of one conversation's (turn, role, text) rows, worked out in one go."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda m: (m[0] is not None, m[0] or 0, m[1].encode(), m[2].encode()))
    seen, codes = set(), []
    for _, role, text in rows:
        shown = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        codes.append((role[:1] or " ") + ("b" if not shown else "d" if (role, text) in seen else "-" if shown[-1] in ".!?" else "t"))
        seen.add((role, text))
    cost, audit = plain_edits(codes)
    last, lines, messages = "", [], iter(rows)
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(messages)
        if edit != "D":
            last = role[:1] if edit == "K" else NEXT[last][-1]
            lines.append(f"{role if edit == 'K' else ROLES[last]}:{text}")
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    faults = [sum(c[1] == f for c in codes) for f in "bdt"]
    return (gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(rng, count):
    """Invented chat turns: roles mostly alternate, some texts are blank, cut off or repeated."""
    rows = []
    for turn in range(count):
        role = rng.choice(["user", "assistant", "system", None, ""]) if rng.random() < 0.2 else ("user", "assistant")[turn % 2]
        text = rng.choice([None, "", " \n", "Cut off", "Again."]) if rng.random() < 0.3 else f"Turn {turn}. \t"
        rows.append((None if rng.random() < 0.1 else turn // 2 * 2, role, text))
    return rows


def test_conversations_of_every_length(spark):
    rng = random.Random(4)
    # Around one and two full blocks, and one conversation that holds most rows.
    sizes = [1, 2, 3, 7, conversations.BLOCK - 1, conversations.BLOCK, conversations.BLOCK + 1, 2 * conversations.BLOCK, 700]
    talks = {i: made_up(rng, size) for i, size in enumerate(sizes)} | {None: made_up(rng, 5)}
    rows = [(i, *row, "other") for i, talk in talks.items() for row in talk]
    # The last column has a name that the operator uses itself.
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(5)
    found = {r[0]: tuple(r)[1:] for r in summarize_repairs(repair_conversations(frame)).collect()}
    assert found == {i: expected(talk) for i, talk in talks.items()}


def test_repaired_messages(spark):
    # Invented chat turns: the answer to the first question is missing.
    rows = [(1, 0, "user", "Hi?"), (1, 1, "user", "Still there?"), (1, 2, "assistant", "Yes."), (1, 3, "user", " ")]
    edits = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = [tuple(r)[1:] for r in edits.orderBy("step").collect()]
    assert found == [
        (0, "D", "user", "Hi?", 0, "user", "-"),
        (1, "K", "user", "Still there?", 1, "user", "-"),
        (2, "K", "assistant", "Yes.", 2, "assistant", "-"),
        (3, "D", "user", " ", 3, "user", "b"),
    ]


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert summarize_repairs(repair_conversations(none)).collect() == []
