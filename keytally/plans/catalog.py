"""Catalog scans, field projections and text sinks over the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from keytally.operators.aggregate import count_by_key
from keytally.operators.project import conform, field_at, select_field
from keytally.plans.data import catalog_with, load, table_path
from keytally.session import fresh_database, work_path
from keytally.sources.sinks import read_written_lines, write_pairs
from keytally.sources.tables import read_table, save_partitioned


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``student``, registered in a fresh database and read back by name."""
    db = catalog_with(spark, data_dir, "student")
    return read_table(spark, db, "student")


def marks_by_day(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Store ``course_marks`` as a catalog table partitioned by ``dt``.

    Range partitioning on (dt, mark_id) before the write gives each task one or
    two days, and spreads a day that holds many rows over several tasks."""
    db = fresh_database(spark)
    save_partitioned(load(spark, data_dir, "course_marks"), db, "course_marks", by=["dt"], spread=["mark_id"])
    return db, "course_marks"


def partitioned_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day-partitioned marks table with its partition column last."""
    db, table = marks_by_day(spark, data_dir)
    return read_table(spark, db, table, partition_columns=True)


def partitioned_table_scan_data_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day-partitioned marks table without the columns the catalog flags as partitions."""
    db, table = marks_by_day(spark, data_dir)
    return read_table(spark, db, table, partition_columns=False)


def rows_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows per day partition; the scan reads no data columns."""
    db, table = marks_by_day(spark, data_dir)
    return count_by_key(read_table(spark, db, table).select("dt"), "dt")


def field_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """``student.age`` read by name after checking the catalog declares it INT."""
    db = catalog_with(spark, data_dir, "student")
    return select_field(read_table(spark, db, "student"), "age", IntegerType())


def field_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first column of ``course_marks``, with its own name and type."""
    db = catalog_with(spark, data_dir, "course_marks")
    return field_at(read_table(spark, db, "course_marks"), 0)


# Target record layout for rows counted per day.
DAY_COUNT_SCHEMA = StructType([StructField("day", StringType()), StructField("cnt", IntegerType())])


def conform_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per ``dt`` shaped by position to the (day STRING, cnt INT) record."""
    counts = count_by_key(load(spark, data_dir, "course_marks"), "dt")
    return conform(counts, DAY_COUNT_SCHEMA)


def _course_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_key(load(spark, data_dir, "course_marks"), "course")


def _sink_round_trip(spark: SparkSession, data_dir: str, style: str) -> DataFrame:
    out = work_path(spark, f"{style}-sink")
    write_pairs(_course_pairs(spark, data_dir), out, "course", "cnt", style, inputs=[table_path(data_dir, "course_marks")])
    return read_written_lines(spark, out)


def tsv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course counts written as ``course<TAB>count`` lines and read back."""
    return _sink_round_trip(spark, data_dir, "tsv")


def tuple_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course counts written as ``(course,count)`` lines and read back."""
    return _sink_round_trip(spark, data_dir, "tuple")


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course counts written as a distributed ``course: count`` report and read back."""
    return _sink_round_trip(spark, data_dir, "report")


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB, tables as views under their own names).

STUDENT_ROWS_SQL = "SELECT name, id, age, dept, remarks, loaded_at::TIMESTAMP AS loaded_at FROM student"
MARK_ROWS_SQL = "SELECT mark_id, student_id, course, mark, dt FROM course_marks"
MARK_DATA_ROWS_SQL = "SELECT mark_id, student_id, course, mark FROM course_marks"
ROWS_PER_DAY_SQL = "SELECT dt, count(*) AS cnt FROM course_marks GROUP BY dt"
STUDENT_AGES_SQL = "SELECT age FROM student"
MARK_IDS_SQL = "SELECT mark_id FROM course_marks"
DAY_COUNT_RECORDS_SQL = "SELECT dt AS day, count(*)::INT AS cnt FROM course_marks GROUP BY dt"
COURSE_TSV_LINES_SQL = "SELECT course || chr(9) || count(*) AS line FROM course_marks GROUP BY course"
COURSE_TUPLE_LINES_SQL = "SELECT '(' || course || ',' || count(*) || ')' AS line FROM course_marks GROUP BY course"
COURSE_REPORT_LINES_SQL = "SELECT course || ': ' || count(*) AS line FROM course_marks GROUP BY course"
