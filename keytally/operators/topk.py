"""Top-k rows per group, exact, without gathering a hot group in one task.

The plan is a ``row_number`` window filtered to the first k.  Spark plans it
with a partial ``WindowGroupLimit`` in every map task before the shuffle on
the group key, so each task forwards at most k rows per group and a group
holding a third of all rows reaches its final task as k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The ``k`` first rows of every ``group`` by ``order`` with their 1-based
    ``rank``; ``order`` should end in a tie-break that is unique per group."""
    if k < 1:
        raise ValueError("k must be at least 1")
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)
