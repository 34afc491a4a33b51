"""Approximate statistics over word counts, all mergeable across partitions.

Distinct counts use the built-in HyperLogLog sketch aggregate
(``hll_sketch_agg``, Apache DataSketches): each map task folds its rows into a
sketch of 2^lg_k registers and only sketches are shuffled, so the estimate
does not depend on how rows are partitioned, and sketches kept per batch can
be merged later with ``hll_union_agg``.  Quantiles use KLL sketches
(``kll_sketch_agg_bigint``), mergeable the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_estimate(
    df: DataFrame, col: str, lg_k: int, by: Sequence[str] = (), name: str = "words", fan_in: int = 32
) -> DataFrame:
    """HyperLogLog estimate of the distinct non-null values of ``col`` (per ``by`` group).

    The relative standard error is about ``1.04 / sqrt(2**lg_k)``: 0.8% for
    lg_k 14, 1.6% for lg_k 12; two of them bound the error in about 95% of
    cases.

    Sketches are merged as a two-level tree: every map task's sketch goes to
    one of ``fan_in`` merge groups (by map partition), and each group's at
    most ``fan_in`` merged sketches are then unioned.  A global estimate, or a
    group holding a third of all rows, thus never funnels every map task's
    sketch into one task; unions are lossless, so the estimate is unchanged."""
    branch = F.pmod(F.spark_partition_id(), F.lit(fan_in)).alias("_branch")
    # The sketch skips empty strings; their hash is a value like any other.
    hashed = F.when(F.col(col).isNotNull(), F.xxhash64(col))
    partial = df.groupBy(*by, branch).agg(F.hll_sketch_agg(hashed, lg_k).alias("_sketch"))
    merged = F.hll_union_agg(F.col("_sketch"))
    est = F.hll_sketch_estimate(merged).cast("bigint").alias(name)
    return partial.groupBy(*by).agg(est) if by else partial.agg(est)


def heavy_hitters(counts: DataFrame, share: float, key: str = "word", value: str = "cnt") -> DataFrame:
    """Keys whose count is at least ``share`` of the total of ``value``.

    ``counts`` holds one exact count per key, built by a distributed aggregate
    that spills instead of growing without bound.  The total is a scalar
    subquery over the same aggregate, whose shuffle Spark reuses, so the input
    is read once."""
    total = counts.select(F.sum(value)).scalar()
    # Compare in exact integers: cnt * q >= total * p for share = p / q, so a
    # key at exactly the threshold is never lost to rounding.
    ratio = Fraction(share).limit_denominator(10**9)
    lhs = F.col(value).cast("decimal(38,0)") * F.lit(ratio.denominator)
    return counts.where(lhs >= total.cast("decimal(38,0)") * F.lit(ratio.numerator))


def count_quantiles(
    counts: DataFrame, probabilities: Sequence[float], value: str = "cnt", k: int = 1000, fan_in: int = 32
) -> DataFrame:
    """One row per probability ``q`` with a value of ``counts[value]`` whose rank
    is close to ``q`` times the number of rows.

    A KLL sketch (built in) of parameter ``k`` answers rank queries within about
    ``2.3 / k**0.97`` of the row count (0.3% for k = 1000) with 99% confidence.
    Sketches are merged as a two-level tree, like :func:`distinct_estimate`."""
    probs = [float(p) for p in probabilities]
    branch = F.pmod(F.spark_partition_id(), F.lit(fan_in)).alias("_branch")
    partial = counts.groupBy(branch).agg(F.kll_sketch_agg_bigint(F.col(value).cast("bigint"), k).alias("_sketch"))
    merged = partial.agg(F.kll_merge_agg_bigint(F.col("_sketch"), k).alias("_sketch"))
    ranks = F.array(*[F.lit(p) for p in probs])
    qs = merged.select(F.kll_sketch_get_quantile_bigint(F.col("_sketch"), ranks).alias("v"))
    return qs.select(
        F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("i", "q"), F.col("v")
    ).select(F.col("q"), F.col("v")[F.col("i")].cast("bigint").alias(value))
