"""Catalog tables: scans by database and table name, positional inserts into
existing tables, and day-partitioned storage.

Reads go through ``spark.table`` so the catalog decides the format and
location; writes use ``insertInto``, which matches columns by position, never
creates a table, and refuses a missing table or too few columns.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.operators.project import conform
from keytally.session import stored, work_path


def qualified(db: str, table: str) -> str:
    return f"`{db}`.`{table}`"


def register_files(spark: SparkSession, db: str, table: str, location: str, fmt: str = "parquet") -> str:
    """Record existing files as an external catalog table; no data is copied."""
    spark.sql(f"CREATE TABLE {qualified(db, table)} USING {fmt} LOCATION '{location}'")
    return f"{db}.{table}"


def read_table(spark: SparkSession, db: str, table: str, partition_columns: bool = True) -> DataFrame:
    """Every row of ``db.table``, in whatever format the catalog records.

    With ``partition_columns=False`` the columns the catalog flags as partition
    columns are left out (chosen by the flag, not by name), so partition pruning
    and column pruning still reach the scan."""
    df = spark.table(qualified(db, table))
    if partition_columns:
        return df
    flagged = set(partition_column_names(spark, db, table))
    return df.select(*[c for c in df.columns if c not in flagged])


def partition_column_names(spark: SparkSession, db: str, table: str) -> list[str]:
    """Columns the catalog flags as partition columns of ``db.table``."""
    return [c.name for c in spark.catalog.listColumns(f"{db}.{table}") if c.isPartition]


def table_location(spark: SparkSession, db: str, table: str) -> str:
    """Storage location the catalog records for a table."""
    described = json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(db, table)} AS JSON").first()[0])
    if not described.get("location"):
        raise ValueError(f"{db}.{table} has no recorded location")
    return described["location"]


def write_table(df: DataFrame, db: str, table: str, overwrite: bool = False) -> DataFrame:
    """Insert ``df`` into the existing ``db.table`` by column position; returns the inserted rows.

    Appends by default; ``overwrite=True`` replaces the table's rows.  Values
    are cast to the target's column types under the store-assignment rules, so
    a count too large for an INT column fails the job instead of wrapping.  The
    finished rows are first stored in the session's shared folder: if they cannot
    be computed, the table is not touched, whatever committer it is written with."""
    schema = df.sparkSession.table(qualified(db, table)).schema
    if len(df.columns) != len(schema):
        raise ValueError(f"{len(df.columns)} columns do not match the {len(schema)} of {db}.{table}")
    rows = stored(conform(df, schema), "inserted")
    rows.write.insertInto(qualified(db, table), overwrite=overwrite)
    return rows


def replace_partitions(df: DataFrame, db: str, table: str) -> None:
    """Insert ``df`` by column position into the existing partitioned ``db.table``,
    replacing exactly the partitions its rows fall into; all others stay.

    The rows are stored first, so a failure while computing them replaces nothing.
    The insert runs in a child session, which leaves the caller's settings alone."""
    rows = conform(df, df.sparkSession.table(qualified(db, table)).schema)
    path = work_path(df.sparkSession, "partitions")
    rows.write.parquet(path)
    child = df.sparkSession.newSession()
    child.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    child.read.schema(rows.schema).parquet(path).write.insertInto(qualified(db, table), overwrite=True)


def save_partitioned(
    df: DataFrame, db: str, table: str, by: Sequence[str], spread: Sequence[str] = ()
) -> None:
    """Store ``df`` as a new catalog table partitioned by ``by``.

    Rows are first range partitioned on ``by`` plus ``spread`` so that every
    task writes files for one or two partition values, and a partition value
    holding a large share of rows is spread over several tasks."""
    if spread:
        df = df.repartitionByRange(*[F.col(c) for c in (*by, *spread)])
    df.write.partitionBy(*by).format("parquet").saveAsTable(qualified(db, table))
