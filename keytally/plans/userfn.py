"""Jobs that run user-supplied code on the workers: functions from a shipped
Python module, a function from a shipped native library, and external
commands or shipped shell scripts fed with table rows."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.text import SPACE, TAB
from keytally.operators.aggregate import count_by_key, word_counts
from keytally.operators.native import native_function
from keytally.operators.pipe import pipe_command, pipe_lines, pipe_script, shipped_script
from keytally.operators.tokens import explode_tokens
from keytally.operators.shipping import system_library
from keytally.operators.userfn import aggregate_with, reduce_with
from keytally.plans.data import lines_table, load, table_path
from keytally.session import stored, work_path
from keytally.sources.files import read_lines
from keytally.sources.paths import check_apart, split_path_list
from keytally.sources.sinks import read_written_lines, write_counts, write_lines

RESOURCES = os.path.join(os.path.dirname(os.path.abspath(__file__)), "resources")
TALLY_OPS = os.path.join(RESOURCES, "tally_ops.py")
TAG_SCRIPT = os.path.join(RESOURCES, "tag_lines.sh")
PREFIX_FILE = os.path.join(RESOURCES, "prefix.txt")
# Environment for case-mapping commands: the C locale maps ASCII letters only.
ASCII_ONLY = {"LC_ALL": "C"}


def math_sqrt(spark: SparkSession):
    """``sqrt`` of the system C math library, shipped to and loaded on the workers."""
    return native_function(spark, system_library("m"), "sqrt", ("double",), "double")


def _tokens(spark: SparkSession, data_dir: str, sep: str) -> DataFrame:
    words = explode_tokens(lines_table(spark, data_dir), "line", sep)
    return words.select("word", F.lit(1).cast("bigint").alias("one"))


def aggregate_with_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of marks per course computed by the shipped module's ``total``."""
    marks = load(spark, data_dir, "course_marks")
    return aggregate_with(spark, marks, "course", "mark", TALLY_OPS, "total", name="total")


def group_median_with_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median mark per course by the shipped ``median``, which needs the whole group."""
    marks = load(spark, data_dir, "course_marks")
    return aggregate_with(spark, marks, "course", "mark", TALLY_OPS, "median", name="median", result_type="double")


def reduce_with_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bitwise XOR of mark ids per course, folded pairwise by the shipped ``xor``."""
    marks = load(spark, data_dir, "course_marks")
    return reduce_with(spark, marks, "course", "mark_id", TALLY_OPS, "xor", name="folded")


def native_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square root of every mark by the shipped math library, once per row."""
    sqrt = math_sqrt(spark)
    marks = load(spark, data_dir, "course_marks")
    return marks.select("mark_id", sqrt("mark").alias("root"))


def native_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per course, then the shipped library's square root once per course."""
    sqrt = math_sqrt(spark)
    counts = count_by_key(load(spark, data_dir, "course_marks"), "course")
    return counts.select("course", "cnt", sqrt("cnt").alias("root"))


def pipe_command_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student ids and names streamed through ``tr a-z A-Z``; ``LC_ALL=C``,
    merged over the worker's environment, keeps the mapping to ASCII letters."""
    students = load(spark, data_dir, "student").select("id", "name")
    return pipe_command(spark, students, ["tr", "a-z", "A-Z"], "id bigint, name string", env=ASCII_ONLY)


def pipe_command_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student ids and multi-line remarks streamed through ``cat`` unchanged."""
    students = load(spark, data_dir, "student").select("id", "remarks")
    return pipe_command(spark, students, ["cat"], "id bigint, remarks string")


def pipe_script_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every course code through the shipped script, with an argument, an
    environment variable and a side file."""
    courses = load(spark, data_dir, "course_marks").select("course")
    return pipe_script(
        spark, courses, TAG_SCRIPT, "line string", args=["arg"], env={"TAG": "env"}, files=[PREFIX_FILE]
    )


def pipe_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students without repeated rows, by ``sort -u`` on the workers.

    Equal rows are brought to the same command first; every column comes back in its
    own type, among them an exact decimal, a timestamp and a date."""
    students = load(spark, data_dir, "student").select(
        "name",
        "id",
        F.col("age").cast("decimal(12,2)").alias("age"),
        "dept",
        "remarks",
        "loaded_at",
        F.to_date(F.to_utc_timestamp("loaded_at", F.current_timezone())).alias("loaded_on"),
    )
    return pipe_command(spark, students.repartition(*students.columns), ["sort", "-u"], students.schema, env=ASCII_ONLY)


def pipe_files(
    spark: SparkSession,
    inputs: str,
    output: str,
    command: str | None = None,
    script: str | None = None,
    args: Sequence[str] = (),
    env: Mapping[str, str] | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """Lines of the text files ``inputs`` through a command or a shipped shell script;
    what it prints replaces the folder ``output`` once every instance has succeeded."""
    if (command is None) == (script is None):
        raise ValueError("give either a command or a script")
    check_apart(output, split_path_list(inputs))
    argv = [command, *args] if script is None else [*shipped_script(spark, script), *args]
    printed = pipe_lines(spark, read_lines(spark, inputs), argv, env, parallelism, cwd_from_files=script is not None)
    write_lines(stored(printed, "piped"), output, split_path_list(inputs))
    return read_written_lines(spark, output)


def pipe_then_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines lower-cased by ``tr A-Z a-z`` on the workers, then space word counted."""
    lines = lines_table(spark, data_dir)
    piped = pipe_command(spark, lines, ["tr", "A-Z", "a-z"], "line string", env=ASCII_ONLY)
    return word_counts(piped, "line", SPACE)


def word_count_tab_shipped_reducer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab word count whose per-word totals come from the shipped ``total``,
    written as key-sorted ``word<TAB>count`` lines."""
    counts = aggregate_with(spark, _tokens(spark, data_dir, TAB), "word", "one", TALLY_OPS, "total", name="cnt")
    out = work_path(spark, "tab-shipped-reducer")
    return write_counts(counts, out, "tsv", ordered=True, inputs=[table_path(data_dir, "doc_lines")])


def word_count_space_shipped_combiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space word count whose partial counts are merged pairwise by the shipped
    ``add`` before and after the shuffle, written as ``(word,count)`` lines."""
    counts = reduce_with(spark, _tokens(spark, data_dir, SPACE), "word", "one", TALLY_OPS, "add", name="cnt")
    out = work_path(spark, "space-shipped-combiner")
    return write_counts(counts, out, "tuple", inputs=[table_path(data_dir, "doc_lines")])


def word_count_tab_native(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab word count with the shipped library's square root of every count;
    the counts are written as key-sorted ``word<TAB>count`` lines."""
    sqrt = math_sqrt(spark)
    counts = word_counts(lines_table(spark, data_dir), "line", TAB)
    result = counts.select("word", "cnt", sqrt("cnt").alias("root"))
    inputs = [table_path(data_dir, "doc_lines")]
    return write_counts(result, work_path(spark, "tab-native"), "tsv", ordered=True, inputs=inputs)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB, tables as views under their own names).

MARK_TOTALS_SQL = "SELECT course, sum(mark)::BIGINT AS total FROM course_marks GROUP BY course"
MARK_MEDIANS_SQL = "SELECT course, median(mark)::DOUBLE AS median FROM course_marks GROUP BY course"
MARK_ID_XOR_SQL = "SELECT course, bit_xor(mark_id) AS folded FROM course_marks GROUP BY course"
MARK_ROOTS_SQL = "SELECT mark_id, sqrt(mark) AS root FROM course_marks"
COURSE_COUNT_ROOTS_SQL = "SELECT course, count(*) AS cnt, sqrt(count(*)) AS root FROM course_marks GROUP BY course"
UPPER_NAMES_SQL = (
    "SELECT id, CASE WHEN name IS NULL THEN NULL ELSE "
    "translate(name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') END AS name FROM student"
)
DISTINCT_STUDENTS_SQL = """
SELECT DISTINCT name, id, age::DECIMAL(12,2) AS age, dept, remarks, loaded_at, loaded_at::DATE AS loaded_on FROM student
"""
ID_REMARKS_SQL = "SELECT id, remarks FROM student"
TAGGED_COURSES_SQL = "SELECT 'arg:env:file:' || course AS line FROM course_marks"
LOWERED_SPACE_WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt
FROM (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM (SELECT translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line FROM doc_lines)
)
GROUP BY word
"""
TAB_WORD_COUNT_ROOTS_SQL = """
SELECT word, count(*) AS cnt, sqrt(count(*)) AS root
FROM (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, chr(9)), chr(9)) END) AS word
  FROM doc_lines
)
GROUP BY word
"""
