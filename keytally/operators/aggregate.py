"""Counting and summing by key.

Every aggregate here is a built-in Spark aggregate, so the plan is a partial
``HashAggregate`` in each map task, one hash ``Exchange`` of the partial
results, and a final ``HashAggregate``.  A key that holds a third of all rows
costs one partial row per map task, so hot keys never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.operators.tokens import explode_tokens


def count_by_key(df: DataFrame, key: str, nulls: str = "keep", name: str = "cnt") -> DataFrame:
    """Rows per distinct value of ``key`` as a 64-bit count.

    ``nulls="keep"`` makes null a group of its own; ``nulls="error"`` fails the
    job when any key is null.  The check is a filter, so it runs whichever columns
    of the result are read.
    """
    if nulls not in ("keep", "error"):
        raise ValueError("nulls must be 'keep' or 'error'")
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    if nulls == "error":
        k = F.col(key)
        failure = F.raise_error(F.lit(f"null key in column {key}: every row needs a value"))
        counted = counted.where(F.when(k.isNull(), failure.cast("boolean")).otherwise(True))
    return counted


def sum_by_key(df: DataFrame, key: str, value: str, name: str = "total") -> DataFrame:
    """64-bit sum of the non-null ``value`` per key; null when a key has none."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(name))


def word_counts(df: DataFrame, line: str, sep: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of every ``sep`` token over all lines: ``(*keep, word, cnt)``."""
    words = explode_tokens(df, line, sep, keep=keep)
    return words.groupBy(*keep, "word").agg(F.count(F.lit(1)).alias("cnt"))
