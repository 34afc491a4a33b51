"""Running word totals updated batch by batch, exactly once.

The totals live in versions, each written once to a new folder below
``<root>/totals``, one row per word, bucketed by word.  A small ledger,
``<root>/ledger``, records which batch produced which version in which folder
and with how many buckets; appending that one row is the commit.  Readers take
the version the ledger names last, so a half-written version is never seen,
and nothing is overwritten or deleted.  A batch whose id is in the ledger is
not applied again, so rerunning a job after a stop adds nothing twice.  One
writer at a time is assumed.

Because the totals are bucketed by word into as many buckets as the session
shuffles into, merging a batch is a full outer join that reads the totals
bucket by bucket without shuffling them; only the batch's own counts move.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.text import SPACE
from keytally.operators.aggregate import word_counts
from keytally.plans.data import lines_table, load
from keytally.session import work_path
from keytally.sources.files import read_if_present
from keytally.sources.tables import qualified


def _ledger(spark: SparkSession, root: str) -> list:
    """Commit rows (batch_id, version, folder, buckets); one small row per batch."""
    ledger = read_if_present(spark, f"{root}/ledger")
    return [] if ledger is None else ledger.collect()


def _database(spark: SparkSession, root: str) -> str:
    """This session's catalog database for the versions of ``root``."""
    name = "kt_totals_" + hashlib.sha1(root.encode()).hexdigest()[:12]
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{work_path(spark, 'totals-catalog')}'")
    return name


def _table_name(folder: str) -> str:
    return "v_" + hashlib.sha1(folder.encode()).hexdigest()[:16]


def _open_version(spark: SparkSession, root: str, folder: str, buckets: int) -> DataFrame:
    """A committed version as a bucketed table, recorded in this session's catalog."""
    table = qualified(_database(spark, root), _table_name(folder))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (word STRING, cnt BIGINT) USING parquet "
        f"CLUSTERED BY (word) INTO {buckets} BUCKETS LOCATION '{folder}'"
    )
    return spark.table(table)


def current_totals(spark: SparkSession, root: str) -> DataFrame | None:
    """The committed totals ``(word, cnt)``, or None before the first commit."""
    ledger = _ledger(spark, root)
    if not ledger:
        return None
    last = max(ledger, key=lambda r: r.version)
    return _open_version(spark, root, last.folder, last.buckets)


def apply_batch(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    batch_id: str,
    initial: DataFrame | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add the ``(word, cnt)`` rows of ``batch`` into the totals under ``root``.

    Before the first commit the totals start from ``initial`` (rows of a word
    add up).  ``buckets`` applies to the first version (default: the session's
    shuffle partitions) and is kept from then on.  Returns the committed
    totals after the batch."""
    ledger = _ledger(spark, root)
    if batch_id in {r.batch_id for r in ledger}:
        return current_totals(spark, root)
    if ledger:
        buckets = max(ledger, key=lambda r: r.version).buckets
    else:
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    added = batch.groupBy("word").agg(F.sum(F.col("cnt").cast("bigint")).alias("cnt"))
    base = current_totals(spark, root)
    if base is not None:
        t, b = base.alias("t"), added.alias("b")
        merged = t.join(b, "word", "full_outer").select(
            "word", (F.coalesce(F.col("t.cnt"), F.lit(0)) + F.coalesce(F.col("b.cnt"), F.lit(0))).alias("cnt")
        )
    elif initial is not None:
        parts = initial.select("word", F.col("cnt").cast("bigint").alias("cnt")).unionByName(added)
        merged = parts.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    else:
        merged = added
    version = max((r.version for r in ledger), default=0) + 1
    folder = f"{root}/totals/v{version:08d}-{uuid.uuid4().hex}"
    table = qualified(_database(spark, root), _table_name(folder))
    merged.write.bucketBy(buckets, "word").sortBy("word").format("parquet").option("path", folder).saveAsTable(table)
    commit = spark.createDataFrame(
        [(batch_id, version, folder, buckets)], "batch_id string, version int, folder string, buckets int"
    )
    commit.write.mode("append").parquet(f"{root}/ledger")
    return current_totals(spark, root)


def incremental_word_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space word counts of ``doc_lines`` added into the totals of ``word_totals``.

    The batch is applied, then applied again as a restarted job would; the
    ledger makes the second run a no-op."""
    root = work_path(spark, "word-totals")
    initial = load(spark, data_dir, "word_totals")
    batch = word_counts(lines_table(spark, data_dir), "line", SPACE)
    batch_id = f"doc_lines@{data_dir.rstrip('/')}"
    apply_batch(spark, root, batch, batch_id, initial)
    return apply_batch(spark, root, batch, batch_id, initial)


UPSERTED_WORD_TOTALS_SQL = """
SELECT word, sum(cnt)::BIGINT AS cnt
FROM (
  SELECT word, cnt FROM word_totals
  UNION ALL
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END) AS word, 1 AS cnt
  FROM doc_lines
)
GROUP BY word
"""
