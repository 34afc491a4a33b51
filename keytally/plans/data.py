"""Locating the standard input tables inside a data folder.

Each table is one Parquet dataset named ``<table>.parquet`` inside the folder
given to a job.  Catalog-based jobs record these files as external tables in a
fresh database instead of copying them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keytally.session import fresh_database
from keytally.sources.tables import register_files


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def lines_table(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``columns`` (default: ``line``) of the text lines table ``doc_lines``."""
    return load(spark, data_dir, "doc_lines").select(*(columns or ("line",)))


def catalog_with(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """A fresh database holding the named tables as external Parquet tables."""
    db = fresh_database(spark)
    for t in tables:
        register_files(spark, db, t, table_path(data_dir, t))
    return db
