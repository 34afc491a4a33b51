"""Jobs over marks and the students they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.operators.asof import join_valid
from keytally.operators.tablefn import table_with
from keytally.plans.data import load
from keytally.plans.userfn import TALLY_OPS
from keytally.session import fresh_database, stored
from keytally.sources.layout import save_clustered
from keytally.sources.tables import read_table

DAY = 86_400_000_000


def end_of_day(day: str) -> F.Column:
    """The instant after the UTC day written in column ``day``; null unless it is a date like 2026-01-05."""
    date = F.when(F.col(day).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col(day).try_cast("date"))
    return F.timestamp_micros((F.unix_date(date).cast("long") + 1) * DAY)


def marks_with_valid_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mark with age, department and loading time of its student's record as of the mark's day.

    Records loaded later never matter, so a report on past marks stays the same when
    students are corrected."""
    marks, students = load(spark, data_dir, "course_marks"), load(spark, data_dir, "student")
    records = students.select("id", "age", "dept", "loaded_at")
    joined = join_valid(marks, records, "student_id", end_of_day("dt"), "id", "loaded_at", ties=["age", "dept"])
    return joined.select(*marks.columns, "valid.age", "valid.dept", "valid.loaded_at")


def grade_curve_with_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each course's grade curve: for every mark given, the share of marks that are no higher."""
    marks = load(spark, data_dir, "course_marks")
    return table_with(spark, marks, "course", "mark", TALLY_OPS, "shares", "mark int, share double")


def marks_layout_two_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All marks, stored anew so that a filter on student or on course reads few of the files."""
    db = fresh_database(spark)
    save_clustered(load(spark, data_dir, "course_marks"), db, "marks", by=["student_id", "course"], spread=["mark_id"])
    return read_table(spark, db, "marks")


def course_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of courses that share students: how many, and how much more often than chance (``lift``).

    Students who take the same courses are counted together first, so a common choice of
    courses adds its pairs once."""
    marks = load(spark, data_dir, "course_marks").where("student_id is not null")
    takes = stored(marks.select("student_id", "course").distinct(), "takes")
    choices = takes.groupBy("student_id").agg(F.sort_array(F.collect_list("course")).alias("courses"))
    common = choices.groupBy("courses").agg(F.count("*").alias("n"))
    first = common.select("courses", "n", F.posexplode("courses").alias("at", "course_a"))
    later = F.explode(F.slice("courses", F.col("at") + 2, F.size("courses")))
    pairs = first.select("course_a", later.alias("course_b"), "n").groupBy("course_a", "course_b").agg(F.sum("n").alias("students"))
    sizes, everyone = takes.groupBy("course").agg(F.count("*").alias("size")), takes.select("student_id").distinct().count()
    size = lambda side: sizes.select(F.col("course").alias(f"course_{side}"), F.col("size").cast("double").alias(side))
    lift = F.col("students") * F.lit(float(everyone)) / (F.col("a") * F.col("b"))
    return pairs.join(size("a"), "course_a").join(size("b"), "course_b").select("course_a", "course_b", "students", lift.alias("lift"))


# The same results stated in SQL (DuckDB, tables as views under their own names).
MARKS_WITH_VALID_RECORD_SQL = """
WITH marks AS (SELECT row_number() OVER () AS n, * FROM course_marks)
SELECT m.mark_id, m.student_id, m.course, m.mark, m.dt, s.age, s.dept, s.loaded_at
FROM marks m LEFT JOIN student s
  ON s.id = m.student_id AND regexp_full_match(m.dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
 AND s.loaded_at < ((TRY_CAST(m.dt AS DATE) + INTERVAL 1 DAY)::TIMESTAMP AT TIME ZONE 'UTC')
QUALIFY row_number() OVER (
  PARTITION BY m.n ORDER BY s.loaded_at DESC NULLS LAST, s.age DESC NULLS LAST, encode(s.dept) DESC NULLS LAST
) = 1
"""
GRADE_CURVES_SQL = """
SELECT course, mark, sum(n) OVER (PARTITION BY course ORDER BY mark) / sum(n) OVER (PARTITION BY course) AS share
FROM (SELECT course, mark, count(*) AS n FROM course_marks WHERE mark IS NOT NULL GROUP BY course, mark)
"""
COURSE_PAIRS_SQL = """
WITH takes AS (SELECT DISTINCT student_id, course FROM course_marks WHERE student_id IS NOT NULL),
sizes AS (SELECT course, count(*)::DOUBLE AS size FROM takes GROUP BY course),
pairs AS (
  SELECT a.course AS course_a, b.course AS course_b, count(*) AS students
  FROM takes a JOIN takes b ON a.student_id = b.student_id AND encode(a.course) < encode(b.course)
  GROUP BY a.course, b.course
)
SELECT course_a, course_b, students,
       students * (SELECT count(DISTINCT student_id) FROM takes)::DOUBLE / (a.size * b.size) AS lift
FROM pairs JOIN sizes a ON a.course = course_a JOIN sizes b ON b.course = course_b
"""
ALL_MARKS_SQL = "SELECT * FROM course_marks"
