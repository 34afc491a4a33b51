"""Running counts over arriving data with Structured Streaming.

Sources are folders that receive new files (Parquet rows or raw text files);
the file source's checkpointed log makes every file count exactly once across
stops and restarts.  Each count is a built-in streaming aggregate whose state
lives in the checkpoint.  After every micro-batch the keys whose counts
changed are published with their complete new counts ("update" output) in a
write-once folder per batch attempt, committed in a small log; a replayed
batch commits a new attempt that supersedes the old one, so the published
table is exactly-once and nothing is ever overwritten.  :func:`read_published`
folds the batches into the current table, the latest row per key;
:func:`compact_published` folds them into committed snapshots so readers skip
the batches already folded.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from keytally.functions.text import SPACE
from keytally.operators.tokens import explode_tokens
from keytally.sources.files import decoded_path, read_if_present


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session for streaming jobs, sharing ``spark``'s cluster and catalog.

    A streaming aggregate keeps its state in as many partitions as
    ``spark.sql.shuffle.partitions`` says when it first starts, and keeps that
    number for life.  A child session lets a job size it (default: the
    cluster's default parallelism) without changing the caller's settings.

    The files of a micro-batch are looked up by one task a core.  Spark's default is
    one task a file, each of which reports several kilobytes to Spark's driver."""
    child = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    child.conf.set("spark.sql.shuffle.partitions", str(state_partitions or cores))
    _set_default(child, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(cores))
    return child


def _set_default(spark: SparkSession, name: str, value: str) -> None:
    """Set ``name`` unless the session has a value for it."""
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, value)


#: Age beyond which a stream passes over new files: none that occurs.  Spark's own
#: default drops files older than a week, silently.  The names of all files read stay
#: in the memory of Spark's driver; a job whose files are never late may set less.
MAX_FILE_AGE = "36500d"


def parquet_arrivals(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000, max_file_age: str = MAX_FILE_AGE
) -> DataFrame:
    """A stream of the rows of Parquet files as they land in ``folder``, whatever their age."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", max_file_age)
        .parquet(folder)
    )


def text_arrivals(
    spark: SparkSession, pattern: str, files_per_batch: int = 1000, max_file_age: str = MAX_FILE_AGE
) -> DataFrame:
    """A stream of ``(path, line)`` of text files as they land in the folders
    matched by ``pattern``.  Names starting with ``_`` or ``.`` and subfolders
    are not read, gzip files are decompressed, invalid UTF-8 is repaired."""
    raw = spark.readStream.format("text").option("maxFilesPerTrigger", files_per_batch).option(
        "maxFileAge", max_file_age
    ).load(pattern)
    return raw.select(
        decoded_path(F.col("_metadata.file_path")).alias("path"), F.make_valid_utf8(F.col("value")).alias("line")
    )


def running_word_counts(lines: DataFrame, sep: str) -> DataFrame:
    """Streaming ``(word, cnt)`` of the ``sep`` tokens of ``lines.line``."""
    words = explode_tokens(lines, "line", sep)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_key_counts(rows: DataFrame, key: str) -> DataFrame:
    """Streaming rows per value of ``key`` (null a group of its own)."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))


def hourly_word_counts(lines: DataFrame, lateness: str | None = None) -> DataFrame:
    """Streaming space-word counts per UTC hour of ``written_at``.

    Without ``lateness`` every line counts in its own hour however late it
    arrives, and the state keeps every hour.  With ``lateness`` an hour closes
    once the watermark (latest ``written_at`` seen minus ``lateness``) passes
    its end: its counts are published once, final, its state is dropped, and
    lines for it that arrive later are ignored."""
    timed = lines.where(F.col("written_at").isNotNull())
    if lateness is not None:
        timed = timed.withWatermark("written_at", lateness)
    words = explode_tokens(timed, "line", SPACE, keep=("written_at",))
    counts = words.groupBy(F.window("written_at", "1 hour").alias("hour"), "word").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return counts.select(F.col("hour.start").alias("hour_start"), "word", "cnt")


_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Each batch saves the changes to the state, not whole files of it, and writes a key
#: without looking it up once more to keep the number of keys for the progress report.
_ROCKSDB_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the
    shared folder) unless the session chose a state store itself.

    The default store holds every key in executor memory, which a word count
    over many hours of text outgrows.  A query keeps the store it started
    with across restarts, since the choice is recorded in its checkpoint."""
    if spark.sparkContext.getConf().contains(_PROVIDER):
        return
    if spark.conf.get(_PROVIDER, _IN_MEMORY) == _IN_MEMORY:
        spark.conf.set(_PROVIDER, _ROCKSDB)
        for name, value in _ROCKSDB_DEFAULTS.items():
            _set_default(spark, name, value)


def _attempt() -> str:
    # A letter first, so partition discovery never reads the id as a number.
    return "a" + uuid.uuid4().hex


def _commit(spark: SparkSession, folder: str, row: tuple, schema: str) -> None:
    spark.createDataFrame([row], schema).write.mode("append").parquet(folder)


def publish(
    counts: DataFrame, output: str, checkpoint: str, mode: str = "update", until_caught_up: bool = True
) -> StreamingQuery:
    """Start publishing a streaming aggregate.

    Each micro-batch's rows are written once, to a new folder
    ``<output>/data/batch_id=<n>/attempt=<id>``, then committed by appending
    ``(batch_id, attempt)`` to ``<output>/commits``.  A batch replayed after a
    failure writes and commits a new attempt; readers take each batch's last
    committed attempt, so nothing is ever overwritten or deleted.

    With ``until_caught_up`` the query processes everything available, in as
    many micro-batches as the source allows, and then stops."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = _attempt()
        batch.write.parquet(f"{output}/data/batch_id={batch_id}/attempt={attempt}")
        _commit(batch.sparkSession, f"{output}/commits", (int(batch_id), attempt, time.time_ns()),
                "batch_id long, attempt string, committed_ns long")

    prefer_rocksdb_state(counts.sparkSession)

    writer = (
        counts.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(counts: DataFrame, output: str, checkpoint: str, mode: str = "update") -> None:
    """Process all data available now, then stop; raises if the query failed."""
    query = publish(counts, output, checkpoint, mode=mode, until_caught_up=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _last_commits(spark: SparkSession, folder: str, key: str) -> DataFrame | None:
    """The last committed attempt for every value of ``key`` in a commit log."""
    commits = read_if_present(spark, folder)
    if commits is None:
        return None
    return commits.groupBy(key).agg(F.max_by("attempt", "committed_ns").alias("attempt"))


def _latest_snapshot(spark: SparkSession, snapshots: str) -> tuple[int, str] | None:
    last = _last_commits(spark, f"{snapshots}/commits", "upto")
    if last is None:
        return None
    row = last.orderBy(F.col("upto").desc()).first()
    return (row.upto, row.attempt) if row else None


def _committed_rows(spark: SparkSession, output: str, after: int = -1) -> DataFrame | None:
    """Rows of the last committed attempt of every batch later than ``after``, with
    ``batch_id``; None if there is no such batch.  No other folder is opened.

    Spark's driver holds one folder name a batch; snapshots keep their number small."""
    committed = _last_commits(spark, f"{output}/commits", "batch_id")
    if committed is None:
        return None
    folders = [
        f"{output}/data/batch_id={r.batch_id}/attempt={r.attempt}"
        for r in committed.where(F.col("batch_id") > after).collect()
    ]
    if not folders:
        return None
    data = spark.read.option("basePath", f"{output}/data").parquet(*folders).drop("attempt")
    return data.withColumn("batch_id", F.col("batch_id").cast("long"))


def read_published(
    spark: SparkSession, output: str, keys: Sequence[str], snapshots: str | None = None
) -> DataFrame:
    """The current table of a published aggregate: for every key, its row from
    the latest micro-batch that changed it.

    With ``snapshots`` (see :func:`compact_published`) the fold starts from the
    latest committed snapshot and reads only the batches after it, so the cost
    does not grow with the age of the stream."""
    latest = _latest_snapshot(spark, snapshots) if snapshots else None
    upto, attempt = latest or (-1, None)
    published = _committed_rows(spark, output, upto)
    if latest is not None:
        folded = spark.read.parquet(f"{snapshots}/data/upto={upto}/attempt={attempt}")
        folded = folded.withColumn("batch_id", F.lit(upto).cast("long"))
        published = folded if published is None else folded.unionByName(published)
    if published is None:
        # Data written before any commit (a run stopped at its first batch).
        return spark.read.parquet(f"{output}/data").drop("batch_id", "attempt").where(F.lit(False))
    values = [c for c in published.columns if c not in (*keys, "batch_id")]
    return published.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])


def compact_published(spark: SparkSession, output: str, keys: Sequence[str], snapshots: str) -> int | None:
    """Fold the published batches into a snapshot below ``snapshots``.

    The snapshot is written once to a new folder and committed by appending one
    row to ``<snapshots>/commits``, so a reader never sees a half-written
    snapshot and nothing is overwritten.  Returns the last batch id covered."""
    commits = _last_commits(spark, f"{output}/commits", "batch_id")
    if commits is None:
        return None
    # The commit log has one small row per batch; the data is never scanned for this.
    last = commits.agg(F.max("batch_id")).first()[0]
    previous = _latest_snapshot(spark, snapshots)
    if last is None or (previous is not None and previous[0] == last):
        return last
    current = read_published(spark, output, keys, snapshots)
    attempt = _attempt()
    current.write.parquet(f"{snapshots}/data/upto={last}/attempt={attempt}")
    _commit(spark, f"{snapshots}/commits", (int(last), attempt, time.time_ns()),
            "upto long, attempt string, committed_ns long")
    return last
