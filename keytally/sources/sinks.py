"""Text sinks for key-count pairs, and reading written folders back.

A write replaces the whole output folder (Spark's overwrite mode), after
checking that the folder does not overlap any input.  Ordered writes range
partition on the key and sort inside each partition, so part files read in
name order are in global key order without gathering everything into one file.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.functions.render import pair_line, parse_pair
from keytally.session import stored
from keytally.sources.paths import check_apart


def pair_lines(df: DataFrame, key: str, value: str, style: str, ordered: bool = False) -> DataFrame:
    """Lines ``value`` of rendered pairs; with ``ordered`` in global key order.

    Strings order by their UTF-8 bytes and the null key comes first."""
    if ordered:
        # orderBy plans a range Exchange (sampled bounds) and a local Sort: each
        # part file holds one key range, and ranges follow file names.
        df = df.orderBy(F.col(key).asc_nulls_first())
    return df.select(pair_line(F.col(key), F.col(value), style).alias("value"))


def write_lines(lines: DataFrame, output: str, inputs: Iterable[str] = ()) -> None:
    """Replace ``output`` with the single string column of ``lines``."""
    check_apart(output, inputs)
    lines.write.mode("overwrite").option("compression", "none").text(output)


def write_pairs(
    df: DataFrame,
    output: str,
    key: str | None = None,
    value: str | None = None,
    style: str = "tsv",
    ordered: bool = False,
    inputs: Iterable[str] = (),
) -> None:
    """Write ``key``/``value`` pairs as text lines in ``style``, replacing ``output``.

    ``key`` and ``value`` default to the first and second columns of ``df``."""
    key = key or df.columns[0]
    value = value or df.columns[1]
    write_lines(pair_lines(df, key, value, style, ordered), output, inputs)


def write_counts(
    counts: DataFrame,
    output: str,
    style: str,
    ordered: bool = False,
    inputs: Iterable[str] = (),
    report: str | None = None,
) -> DataFrame:
    """Write ``counts`` (key first, then count) as text lines replacing ``output``.

    The rows are computed once, into a stored copy that both the text files and
    the returned frame read.  They thus keep their types and exact characters, and
    a failure while computing them leaves the old output in place.  With ``report``
    a second folder gets ``key: count`` lines."""
    inputs = list(inputs)
    check_apart(output, inputs)
    if report is not None:
        check_apart(report, [*inputs, output])
    rows = stored(counts, "counts")
    write_pairs(rows, output, style=style, ordered=ordered, inputs=inputs)
    if report is not None:
        write_pairs(rows, report, style="report", inputs=[*inputs, output])
    return rows


def read_written_lines(spark: SparkSession, output: str) -> DataFrame:
    """The lines of a written text folder: ``line``."""
    return spark.read.text(output).select(F.col("value").alias("line"))


def read_pairs(spark: SparkSession, output: str, style: str, key: str = "key", value: str = "cnt") -> DataFrame:
    """Parse a folder written by :func:`write_pairs` back into key text and count."""
    k, v = parse_pair(F.col("value"), style)
    return spark.read.text(output).select(k.alias(key), v.alias(value))


def read_positioned_lines(spark: SparkSession, output: str) -> DataFrame:
    """Lines of a folder with ``pos``, their 1-based position when the files are
    read one after another in name order.

    Each input split is read sequentially by one task, so the monotonically
    increasing id counts lines within a split.  Only the per-split line counts
    (one row per split) are ranked with a window; the lines themselves are
    numbered by a join against those offsets, never in one task.
    """
    rows = spark.read.text(output).select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
        F.col("value").alias("line"),
    )
    splits = rows.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("rid").alias("first"))
    order = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file", "block", "first", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    return rows.join(offsets, ["file", "block"]).select(
        "line", (F.col("before") + F.col("rid") - F.col("first") + 1).alias("pos")
    )
