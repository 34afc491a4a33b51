"""Keeping former students in a table that requires an age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.sources.tables import read_table, write_table


def append_new(rows: DataFrame, db: str, table: str) -> None:
    """Appends those distinct ``rows`` that ``db.table`` does not hold yet.

    Values compare exactly and nulls equal each other.  The new rows are stored before the
    table changes, so it can be read and appended to in one job, and a rerun adds nothing."""
    write_table(rows.distinct().subtract(read_table(rows.sparkSession, db, table)), db, table)


def archive_students_job(spark: SparkSession, db: str, source: str, target: str, quarantine: str) -> None:
    """Appends the students of ``db.source`` to ``db.target``, whose age is required.

    Students without an age go to ``db.quarantine`` with all their columns instead of
    failing the job.  Neither table gets a row that it already holds."""
    students = read_table(spark, db, source)
    append_new(students.where("age is null"), db, quarantine)
    kept = [F.col(c) for c in read_table(spark, db, target).columns]
    append_new(students.where("age is not null").select(*kept), db, target)
