"""Joining rows to the record that was valid at their time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytally.session import stored


def join_valid(
    rows: DataFrame, records: DataFrame, key: str, time: Column, record_key: str, record_time: str, ties: Sequence[str] = ()
) -> DataFrame:
    """Adds ``valid`` to ``rows``: the latest of ``records`` with their key from before ``time``.

    Among records of the same ``record_time`` the one with the largest ``ties`` wins, in
    their order, null lowest.  Rows without a key, a time or an earlier record get null;
    every row comes back once, repeated ones too.

    Both sides are merged in order of key and time, and each row takes the last record
    before it, so a key's rows and records are never paired with each other.  The order is
    kept over range partitions: a key with most of the rows is spread over many of them,
    and only the last record of each partition is handed on."""
    when = F.struct(F.col(record_time).alias("time"), F.lit(True).alias("record"), *[F.col(c).alias(f"tie{i}") for i, c in enumerate(ties)])
    # At equal times a row stands before the records, which are then not yet valid for it.
    early = F.struct(
        time.alias("time"), F.lit(False).alias("record"), *[F.lit(None).cast(records.schema[c].dataType).alias(f"tie{i}") for i, c in enumerate(ties)]
    )
    row, record = (F.struct(*[F.col(f"`{c}`") for c in side.columns]) for side in (rows, records))
    sided = rows.select(F.col(key).alias("key"), early.alias("at"), row.alias("row"))
    both = sided.where("key IS NOT NULL AND at.time IS NOT NULL").unionByName(
        records.where(F.col(record_key).isNotNull() & F.col(record_time).isNotNull()).select(
            F.col(record_key).alias("key"), when.alias("at"), record.alias("valid")
        ),
        allowMissingColumns=True,
    )
    merged = stored(both.repartitionByRange("key", "at").withColumn("part", F.spark_partition_id()), "merged")
    before = Window.partitionBy("part", "key").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = merged.withColumn("valid", F.last("valid", ignorenulls=True).over(before)).where("row IS NOT NULL")
    handed = _handed_on(merged)
    joined = here.join(handed, ["part", "key"], "left").select("row.*", F.coalesce("valid", "earlier").alias("valid"))
    without = sided.where("key IS NULL OR at.time IS NULL").select("row.*", F.lit(None).cast(merged.schema["valid"].dataType).alias("valid"))
    return joined.unionAll(without)


def _handed_on(merged: DataFrame) -> DataFrame:
    """For each partition whose first key began in an earlier one: that key's last record there."""
    edges = merged.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    last = (
        merged.where("valid IS NOT NULL").join(F.broadcast(edges.select("part", F.col("last").alias("key"))), ["part", "key"])
        .groupBy("part", "key").agg(F.max_by("valid", "at").alias("earlier"))
    )
    # Two rows per partition at most, so a key's window is small however many rows it has.
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (
        edges.select("part", F.col("first").alias("key")).join(last, ["part", "key"], "full")
        .withColumn("earlier", F.last("earlier", ignorenulls=True).over(earlier))
        .where("earlier IS NOT NULL")
    )
