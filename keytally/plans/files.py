"""Jobs over the source files that text lines came from."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.operators.overlap import overlapping_pairs
from keytally.plans.data import lines_table, table_path
from keytally.session import stored, work_path
from keytally.sources.paths import check_apart

#: Line numbers of a file that are looked at together.
STRETCH = 10_000


def files_written_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of source files that were being written during the same time, and when.

    A file is written from its earliest to its latest line."""
    spans = lines_table(spark, data_dir, "path", "written_at").groupBy("path").agg(
        F.min("written_at").alias("start"), F.max("written_at").alias("end")
    )
    return overlapping_pairs(spans, "path", "start", "end").withColumnsRenamed({"a": "path_a", "b": "path_b"})


def current_lines(lines: DataFrame) -> DataFrame:
    """Each file's current lines: ``path``, ``line_no``, ``line`` and ``missing``.

    Of the rows for one line, the one ingested last counts, and of equally late ones the
    text that is last by its bytes.  ``missing`` says how many line numbers just before
    this one have no row.  A file's lines lie in stretches of ``STRETCH`` numbers, so a very
    long file is spread over many tasks; only the last number of each stretch is handed on."""
    stretch = F.floor((F.col("line_no") - 1) / STRETCH)
    latest = F.max(F.struct("ingested_at", "line"))["line"]
    # All that follows groups by these two columns at least: the lines are shuffled once.
    dealt = lines.withColumn("stretch", stretch).repartition("path", "stretch")
    now = stored(dealt.groupBy("path", "stretch", "line_no").agg(latest.alias("line")), "current-lines")
    ends = now.groupBy("path", "stretch").agg(F.max("line_no").alias("last"))
    before = ends.select("path", "stretch", F.lag("last", 1, 0).over(Window.partitionBy("path").orderBy("stretch")).alias("before"))
    inside = F.lag("line_no").over(Window.partitionBy("path", "stretch").orderBy("line_no"))
    return now.withColumn("inside", inside).join(before, ["path", "stretch"]).select(
        "path", "line_no", "line", (F.col("line_no") - F.coalesce("inside", "before") - 1).alias("missing")
    )


def write_files(lines: DataFrame, output: str, inputs: Iterable[str] = ()) -> None:
    """Writes every file's ``line`` texts in ``line_no`` order, replacing ``output``.

    Each ``path`` gets a folder, named ``path=`` and the path with its slashes escaped.  Its
    part files, read in name order, are the file's text; a long file has several."""
    check_apart(output, inputs)
    # A column that cannot be null keeps the writer from sorting the rows anew by path only.
    named = lines.select(F.coalesce("path", F.lit("")).alias("path"), "line_no", "line")
    ordered = named.repartitionByRange("path", "line_no").sortWithinPartitions("path", "line_no")
    ordered.select("path", "line").write.mode("overwrite").option("compression", "none").partitionBy("path").text(output)


def rebuild_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the current text of every source file anew; returns its lines and where some are missing."""
    lines = stored(current_lines(lines_table(spark, data_dir, "path", "line_no", "line", "ingested_at")), "rebuilt")
    write_files(lines, work_path(spark, "source-files"), inputs=[table_path(data_dir, "doc_lines")])
    return lines


# The same results stated in SQL (DuckDB, tables as views under their own names).
CURRENT_LINES_SQL = """
SELECT path, line_no, line,
       line_no - lag(line_no, 1, 0) OVER (PARTITION BY path ORDER BY line_no) - 1 AS missing
FROM (SELECT path, line_no, line FROM doc_lines
      QUALIFY row_number() OVER (PARTITION BY path, line_no ORDER BY ingested_at DESC, encode(line) DESC) = 1)
"""
FILES_WRITTEN_TOGETHER_SQL = """
WITH spans AS (SELECT path, min(written_at) AS s, max(written_at) AS e FROM doc_lines WHERE written_at IS NOT NULL GROUP BY path)
SELECT a.path AS path_a, b.path AS path_b, greatest(a.s, b.s) AS shared_from, least(a.e, b.e) AS shared_to
FROM spans a JOIN spans b ON encode(a.path) < encode(b.path) AND a.s <= b.e AND b.s <= a.e
"""
