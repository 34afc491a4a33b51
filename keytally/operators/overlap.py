"""Pairs of time spans that share an instant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The cells of the finest level last 2**FINEST microseconds, about a minute.
FINEST = 26
#: The cells of the coarsest level last 2**COARSEST microseconds, about 36 years.
COARSEST = 50
#: A cell's later spans are dealt to this many groups, each of which gets the cell's earlier ones.
SPREAD = 8


def overlapping_pairs(spans: DataFrame, name: str, start: str, end: str) -> DataFrame:
    """Each pair of ``spans`` that share an instant, once: ``a``, ``b``, ``shared_from`` and ``shared_to``.

    ``name`` tells spans apart and ``a`` is the smaller one; ``start`` and ``end`` are
    timestamps and belong to the span.  Spans without a name, start or end are left out.

    Of two overlapping spans, one starts within the other.  So the index stores each span
    in the few cells that cover it: coarse ones inside, finer ones towards its ends.  A
    start is looked up in the one cell of every level that holds it.  A span thus reaches
    a number of tasks that grows with the logarithm of its length, and pairs that do not
    overlap meet only in the finest cells at a span's ends."""
    timed = spans.select(
        F.col(name).alias("name"), F.unix_micros(start).alias("start"), F.unix_micros(end).alias("end")
    ).where("name IS NOT NULL AND start <= end")
    covering = timed.select(F.struct("start", "name", "end").alias("early"), F.explode(_cover(F.col("start"), F.col("end"))).alias("cell")).select(
        "early", "cell.*", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    )
    levels = F.sequence(F.lit(FINEST), F.lit(COARSEST))
    starting = timed.select(F.struct("start", "name", "end").alias("late"), F.explode(levels).alias("level")).select(
        "late", "level", _cell(F.col("late.start"), F.col("level")).alias("cell"), F.pmod(F.xxhash64("late.name"), F.lit(SPREAD)).cast("int").alias("part")
    )
    # Spans that start together are ordered by name, so each pair has one earlier span.
    met = covering.join(starting, ["level", "cell", "part"]).where(
        "early.end >= late.start AND (early.start < late.start OR early.start = late.start AND early.name < late.name)"
    )
    return met.select(
        F.least("early.name", "late.name").alias("a"),
        F.greatest("early.name", "late.name").alias("b"),
        F.timestamp_micros("late.start").alias("shared_from"),
        F.timestamp_micros(F.least("early.end", "late.end")).alias("shared_to"),
    )


def _cell(time: F.Column, level: F.Column) -> F.Column:
    return F.call_function("shiftright", time, level)


def _cover(start: F.Column, end: F.Column) -> F.Column:
    """Cells (``level``, ``cell``) that together cover a span, none twice.

    On each level the span's remaining cells run from ``low`` to ``high``.  A cell at either
    end whose parent sticks out of that range is taken; the rest is passed to the next level,
    and the coarsest level takes all that is left."""
    cells = []
    for level in range(FINEST, COARSEST + 1):
        # Cells of this level that lie wholly inside the range of the level below.
        low = -_cell(-_cell(start, F.lit(FINEST)), F.lit(level - FINEST))
        high = _cell(_cell(end, F.lit(FINEST)) + 1, F.lit(level - FINEST)) - 1
        at = lambda cell: F.struct(F.lit(level).alias("level"), cell.alias("cell"))
        if level == COARSEST:
            cells.append(F.when(low <= high, F.transform(F.sequence(low, high), at)))
        else:
            cells.append(F.when((low <= high) & (low % 2 != 0), F.array(at(low))))
            cells.append(F.when((low <= high) & (high % 2 == 0), F.array(at(high))))
    none = F.array().cast("array<struct<level:int,cell:bigint>>")
    return F.flatten(F.array(*[F.coalesce(c, none) for c in cells]))
