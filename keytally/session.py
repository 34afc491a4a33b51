"""Where jobs put the files they make: a shared folder named by the session.

On a cluster every scratch file (staged tables, written outputs, streaming
checkpoints) must live on storage all executors see.  The folder comes from
``spark.checkpoint.dir``; only a local session without that setting gets a
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up when a local session lacks one."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is unset: point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="keytally-"))
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path below the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/keytally/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    What follows reads the finished rows: nothing is computed twice, a lost
    executor costs only its own tasks, and an error surfaces before any output
    is touched."""
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_database(spark: SparkSession, label: str = "kt") -> str:
    """Create an empty catalog database whose files live under the shared folder."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    location = work_path(spark, f"db-{name}")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name
