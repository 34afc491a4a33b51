"""Helpers shared by the operators: lineage cuts, Arrow column functions, prefix
sums and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keytally.operators.shipping import ship_library
from keytally.session import stored

#: Bytes of input a Python worker handles at once.
SLICE_BYTES = 8 << 20


class Remembered(dict):
    """Results by string; ``trim`` forgets them all once they take more than ``limit`` bytes."""

    #: What an entry takes beside its characters, as measured: the objects' headers and its place in the table.
    ENTRY = 140

    def __init__(self, limit: int = 32 << 20):
        self.limit, self.held = limit, 0

    def keep(self, key: str, value) -> None:
        self.held += self.ENTRY + len(key) + (len(value) if isinstance(value, bytes) else 0)
        self[key] = value

    def trim(self) -> None:
        if self.held > self.limit:
            self.clear()
            self.held = 0


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of roughly ``SLICE_BYTES`` at most (one row at least)."""
    for batch in batches:
        parts = max(1, -(-batch.nbytes // SLICE_BYTES))
        rows = max(1, -(-batch.num_rows // parts))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_batches(
    df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """``df.mapInArrow`` over bounded batches, with this package importable on the workers."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: fn(slices(batches)), schema)


def add_columns(
    df: DataFrame,
    make: Callable[[pa.RecordBatch], list[pa.Array]],
    added: str,
    without: Sequence[str] = (),
) -> DataFrame:
    """``df`` with the columns declared in ``added``, computed batch by batch in Python.

    A column of ``df`` that bears one of the new names is replaced.  Columns named in
    ``without`` are inputs only."""
    new = StructType.fromDDL(added)
    # The inputs may be among the replaced columns, so all are sent and only some return.
    taken = {name.lower() for name in (*new.names, *without)}
    kept = [i for i, f in enumerate(df.schema) if f.name.lower() not in taken]
    schema = StructType([df.schema[i] for i in kept] + list(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i) for i in kept] + make(batch)
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return map_batches(df, run, schema)


def running_offsets(df: DataFrame, group: str, order: str, size: str, offset: str) -> DataFrame:
    """Adds ``offset``: the sum of ``size`` over the rows of the same ``group`` that
    come earlier by ``order``.

    Rows are range-partitioned and summed inside each partition; partition bases
    are prefix sums over one small row per partition and group, so a group that
    holds most rows is spread over many tasks.  ``group`` and ``size`` must not be
    null, ``order`` must be unique within a group; the rows are stored once."""
    parts = stored(df.repartitionByRange(group, order).withColumn("_part", F.spark_partition_id()), "ranges")
    inside = Window.partitionBy("_part", group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    across = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bases = (
        parts.groupBy("_part", group)
        .agg(F.sum(size).alias("_sum"))
        .select("_part", group, (F.sum("_sum").over(across) - F.col("_sum")).alias("_base"))
    )
    return (
        parts.withColumn("_local", F.sum(size).over(inside) - F.col(size))
        .join(bases, ["_part", group])
        .select(*df.columns, (F.col("_local") + F.col("_base")).alias(offset))
    )


def look_up(df: DataFrame, table: DataFrame, key: str, copies: str) -> DataFrame:
    """Adds the columns of ``table`` to the rows of ``df`` that have its ``key``, null elsewhere.

    ``table`` has one row per key and says in ``copies``, left out of the result, how many rows
    of ``df`` have it.  Keys of more than a thousandth of all rows, a thousand at most, are sent
    to every task; so none of them gathers its rows in one.  The others meet in a shuffle."""
    table = stored(table, "keys")
    hot = table.where(F.col(copies) * 1000 > df.count())
    added = [c for c in table.columns if c not in (key, copies)]
    here = hot.select(key, F.lit(True).alias("_hot"), *[F.col(c).alias(f"_{c}") for c in added])
    near = df.join(F.broadcast(here), key, "left")
    # Rows without a key or already served get a number of their own instead, which spreads them.
    alone = F.when(F.col("_hot") | F.col(key).isNull(), F.monotonically_increasing_id())
    spread = F.struct(F.when(alone.isNull(), F.col(key)).alias("key"), alone.alias("alone"))
    far = table.select(F.struct(F.col(key).alias("key"), F.lit(None).cast("long").alias("alone")).alias("_at"), *added)
    return near.withColumn("_at", spread).join(far, "_at", "left").select(*df.columns, *[F.coalesce(c, f"_{c}").alias(c) for c in added])


def _edge_mark(edges: DataFrame) -> tuple:
    """Count and hash sum of an edge set: equal marks mean that a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected ``edges`` (two columns of 64-bit node ids).

    Returns one row per node that has an edge to another node: ``node`` and
    ``component``, the smallest node id reachable.  Alternates two rewrites that
    point each node's neighbours at the smallest one until every component is a
    star around its smallest node; rounds grow with the logarithm of the longest
    path.  Edges stay distributed, and each round is stored."""
    left, right = (F.col(f"`{c}`").cast("long") for c in edges.columns[:2])
    now = stored(
        edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where("a > b").distinct(),
        "edges",
    )
    mark = _edge_mark(now)
    while mark[0]:
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        # Neighbours above a node move to the smallest node it knows ...
        up = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # ... then those below it do.
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").select(F.when(F.col("b") > F.col("m"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("m").alias("b"))
        now = stored(down.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
        before, mark = mark, _edge_mark(now)
        if mark == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def merge_labels(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Joins the groups of ``left[i]`` and ``right[i]`` for every i, in place.

    ``label`` names each item's group by the group's smallest item."""
    while len(left):
        a, b = label[left], label[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]


def group_links(nodes: np.ndarray, label: np.ndarray) -> pa.Table:
    """One edge from each item to its group's smallest item, as node ids ``a`` and ``b``."""
    moved = label != np.arange(len(label))
    return pa.table({"a": nodes[moved], "b": nodes[label[moved]]})
