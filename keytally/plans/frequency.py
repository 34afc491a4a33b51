"""Frequency jobs over catalog tables: rows per value of the first column
written as text, and rows per value of an integer column appended into an
existing table.

Both read only the one key column (the scan's ReadSchema shows it), count with
a partial and a final aggregate around one shuffle, and write in one action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from keytally.operators.aggregate import count_by_key, sum_by_key
from keytally.operators.project import field_at, select_field
from keytally.plans.data import catalog_with, load, table_path
from keytally.session import work_path
from keytally.sources.sinks import write_counts
from keytally.sources.tables import qualified, read_table, replace_partitions, table_location, write_table


def first_column_counts_to_folder(
    df: DataFrame,
    output: str,
    inputs: list[str],
    style: str = "tuple",
    ordered: bool = False,
    report: str | None = None,
) -> DataFrame:
    """Rows per value of ``df``'s first column, null a group of its own, written
    as ``style`` lines replacing ``output``.  Returns ``(<first column>, cnt)``."""
    key = field_at(df, 0).columns[0]
    counts = count_by_key(field_at(df, 0), key, nulls="keep")
    return write_counts(counts, output, style, ordered, inputs, report)


def count_first_column_job(
    spark: SparkSession,
    db: str,
    table: str,
    output: str,
    report: str | None = None,
    style: str = "tuple",
    ordered: bool = False,
) -> DataFrame:
    """Frequencies of ``db.table``'s first column as ``(value,count)`` lines.

    The key keeps its own type; an output that equals, contains or lies inside
    the table's location is refused before anything is deleted."""
    df = read_table(spark, db, table)
    return first_column_counts_to_folder(
        df, output, [table_location(spark, db, table)], style=style, ordered=ordered, report=report
    )


def count_to_table_job(
    spark: SparkSession, db: str, source: str, target: str, column: str = "age", overwrite: bool = False
) -> DataFrame:
    """Rows of ``db.source`` per value of the INT ``column``, inserted by
    position into the existing two-column table ``db.target``.

    The column's presence and type are checked against the catalog schema
    before any job runs.  A null key fails the job before it writes anything;
    counts that do not fit the target's INT column fail it too.  Appends unless ``overwrite``.  Returns the inserted rows."""
    keys = select_field(read_table(spark, db, source), column, IntegerType())
    target_schema = spark.table(qualified(db, target)).schema
    if len(target_schema.fields) != 2:
        raise ValueError(f"{db}.{target} must have exactly two columns, has {target_schema.simpleString()}")
    return write_table(count_by_key(keys, column, nulls="error"), db, target, overwrite=overwrite)


def daily_counts_job(rows: DataFrame, key: str, day: str, db: str, target: str) -> DataFrame:
    """Rows per ``key`` and ``day`` into the existing table ``db.target``, partitioned by
    its last column: days that occur in ``rows`` are replaced, all others stay.  Returns
    the whole table."""
    replace_partitions(rows.groupBy(key, day).agg(F.count(F.lit(1)).alias("cnt")).select(key, "cnt", day), db, target)
    rows.sparkSession.catalog.refreshTable(qualified(db, target))
    return rows.sparkSession.table(qualified(db, target))


# ---------------------------------------------------------------------------
# Jobs over the standard tables.


def count_first_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-column (``name``) frequencies of the catalog table ``student`` as ``(name,cnt)`` lines."""
    db = catalog_with(spark, data_dir, "student")
    return count_first_column_job(spark, db, "student", work_path(spark, "first-column"))


def count_first_column_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-column frequencies of ``student`` as key-sorted ``name<TAB>cnt`` lines."""
    db = catalog_with(spark, data_dir, "student")
    return count_first_column_job(
        spark, db, "student", work_path(spark, "first-column-ordered"), style="tsv", ordered=True
    )


def count_first_column_bigint(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-column (``mark_id BIGINT``) frequencies of ``course_marks``, type kept."""
    db = catalog_with(spark, data_dir, "course_marks")
    return count_first_column_job(spark, db, "course_marks", work_path(spark, "first-column-bigint"))


def lines_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per source file: the first-column job over ``doc_lines`` (path first)."""
    out = work_path(spark, "lines-per-file")
    return first_column_counts_to_folder(load(spark, data_dir, "doc_lines"), out, [table_path(data_dir, "doc_lines")])


def count_by_int_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past students per ``age`` (must be INT); any null age fails the job."""
    keys = select_field(load(spark, data_dir, "past_student"), "age", IntegerType())
    return count_by_key(keys, "age", nulls="error")


def count_by_any_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students per ``dept``, null a group of its own."""
    return count_by_key(load(spark, data_dir, "student"), "dept", nulls="keep")


def sum_by_key_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """64-bit sum of marks per course, exact course spelling."""
    return sum_by_key(load(spark, data_dir, "course_marks"), "course", "mark")


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB, tables as views under their own names).

PAST_STUDENT_AGES_SQL = "SELECT age, count(*) AS cnt FROM past_student GROUP BY age"
STUDENT_NAME_COUNTS_SQL = "SELECT name, count(*) AS cnt FROM student GROUP BY name"
MARK_ID_COUNTS_SQL = "SELECT mark_id, count(*) AS cnt FROM course_marks GROUP BY mark_id"
LINES_PER_FILE_SQL = "SELECT path, count(*) AS cnt FROM doc_lines GROUP BY path"
STUDENTS_PER_DEPT_SQL = "SELECT dept, count(*) AS cnt FROM student GROUP BY dept"
MARK_TOTALS_PER_COURSE_SQL = "SELECT course, sum(mark)::BIGINT AS total FROM course_marks GROUP BY course"


def department_mark_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean mark per department, each mark under its student's latest department.

    Repeated mark rows count once; marks of unknown students form the null department.
    Of a student's equally late rows, the department last in byte order counts."""
    latest = (
        load(spark, data_dir, "student")
        .where("id is not null")
        .groupBy(F.col("id").alias("student_id"))
        .agg(F.max(F.struct("loaded_at", "dept"))["dept"].alias("dept"))
    )
    marks = load(spark, data_dir, "course_marks").distinct()
    return (
        marks.join(latest, "student_id", "left").groupBy("dept").agg(F.count("mark").alias("marks"), F.avg("mark").alias("average"))
    )


DEPARTMENT_MARK_AVERAGES_SQL = """
WITH latest AS (
    SELECT id, dept FROM student WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, encode(dept) DESC NULLS LAST) = 1
)
SELECT dept, count(mark) AS marks, avg(mark) AS average
FROM (SELECT DISTINCT * FROM course_marks) LEFT JOIN latest ON student_id = id
GROUP BY dept
"""
