"""Aggregating groups with functions from a Python module shipped with the job.

* ``aggregate_with`` calls ``fn(values, counts)`` once per group, on all its
  distinct non-null values in ascending order and how often each occurs.  Spark
  counts equal pairs of key and value first, so a key holding a third of all rows
  costs one row per distinct value.  One task holds a group's distinct values; for
  groups with more of them than fit, ``combine=True`` takes a ``fn(values)`` that can
  be applied again to its own partial results (sum, min, max, ...).
* ``reduce_with``: ``fn(a, b) -> value`` applied pairwise, for associative and
  commutative functions (add, xor, ...).  Elements are paired within each key
  in rounds, and each round calls ``fn`` once on arrays of left and right
  operands, so a function written with ``+`` or ``^`` runs vectorised; a
  function that only takes scalars is applied pair by pair.  A key seen once
  is never passed to ``fn``.

``reduce_with`` and ``combine=True`` merge partial results before the shuffle and
again after it, so they never gather a group's raw values anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from keytally.operators.shipping import ship_library, ship_module, shipped_function


# ---------------------------------------------------------------------------
# Worker-side helpers.

# Map-side partials held per partition before they are emitted early.
CARRY_LIMIT = 1 << 16


def _groups(table: pa.Table, key: str, value: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Keys of the non-null values, the values as int64 laid out key by key,
    and the start index of every key's run (hash grouping, null a key too)."""
    table = table.filter(pc.is_valid(table.column(value)))
    if table.num_rows == 0:
        return pa.array([], table.schema.field(key).type), np.empty(0, np.int64), np.empty(0, np.int64)
    grouped = table.group_by(key, use_threads=False).aggregate([(value, "list")])
    lists = grouped.column(f"{value}_list").combine_chunks()
    vals = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    starts = offsets[:-1] - offsets[0]
    return grouped.column(key).combine_chunks(), vals, starts


def _with_missing(seen: pa.Array, result: pa.Table, key: str, value: str) -> pa.Table:
    """``result`` plus a null-valued row for every key of ``seen`` it lacks."""
    missing = pc.filter(seen, pc.invert(pc.is_in(seen, value_set=result.column(key).combine_chunks())))
    if len(missing) == 0:
        return result
    empty = pa.table({key: missing, value: pa.nulls(len(missing), result.schema.field(value).type)})
    return pa.concat_tables([result, empty.cast(result.schema)])


def _pairwise(fn):
    """``fn`` applied to arrays of operands, elementwise.

    Operands that a sum or product could carry past 64 bits are passed as exact
    Python integers, so that a result out of range fails instead of wrapping."""

    def apply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if len(a) and max(abs(int(x)) for x in (a.min(), a.max(), b.min(), b.max())) >> 31:
            a, b = a.astype(object), b.astype(object)
        try:
            out = fn(a, b)
            if isinstance(out, np.ndarray) and out.shape == a.shape:
                return out.astype(np.int64, copy=False)
        except Exception:
            pass
        return np.fromiter((fn(int(x), int(y)) for x, y in zip(a, b)), np.int64, len(a))

    return apply


def _fold_runs(vals: np.ndarray, starts: np.ndarray, pair) -> np.ndarray:
    """One value per run of ``vals`` (runs begin at ``starts``), merging
    neighbours two at a time in rounds."""
    lengths = np.diff(np.append(starts, len(vals)))
    while len(vals) and lengths.max() > 1:
        run_start = np.repeat(starts, lengths)
        run_len = np.repeat(lengths, lengths)
        pos = np.arange(len(vals)) - run_start
        left = (pos % 2 == 0) & (pos + 1 < run_len)
        survivors = pos % 2 == 0
        out = vals[survivors].copy()
        li = np.nonzero(left)[0]
        out[left[survivors]] = pair(vals[li], vals[li + 1])
        vals = out
        lengths = (lengths + 1) // 2
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    return vals


def _partial_stage(combine, key: str, carry_limit: int):
    """Map side of both operators: ``combine(table)`` turns rows (raw values or
    earlier partials) into one partial row per key.  Each batch is combined on
    its own; the partials pile up and are merged only when they pass twice
    ``carry_limit`` rows, and a merged set still above ``carry_limit`` keys is
    emitted and dropped.  Every row is merged a bounded number of times and
    memory stays within a few times ``carry_limit`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        rows = 0
        for batch in batches:
            part = combine(pa.Table.from_batches([batch]))
            pending.append(part)
            rows += part.num_rows
            if rows > 2 * carry_limit:
                merged = combine(pa.concat_tables(pending))
                if merged.num_rows > carry_limit:
                    yield from merged.to_batches()
                    pending, rows = [], 0
                else:
                    pending, rows = [merged], merged.num_rows
        if pending:
            merged = combine(pa.concat_tables(pending)) if len(pending) > 1 else pending[0]
            if merged.num_rows:
                yield from merged.to_batches()

    return run


def _reduce_partition(module: str, name: str, key: str, value: str, carry_limit: int):
    """Map side of :func:`reduce_with`: each key's values folded pairwise."""

    def combine(table: pa.Table, pair) -> pa.Table:
        seen = pc.unique(table.column(key))
        keys, vals, starts = _groups(table, key, value)
        folded = pa.table({key: keys, value: pa.array(_fold_runs(vals, starts, pair), pa.int64())})
        return _with_missing(seen, folded, key, value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pairwise(shipped_function(module, name))
        yield from _partial_stage(lambda t: combine(t, pair), key, carry_limit)(batches)

    return run


def _reduce_sorted_runs(module: str, name: str, key: str, value: str):
    """Final stage: rows arrive sorted by key; each run of partials is folded
    pairwise into one row, holding at most one batch and one run at a time."""

    def finish(pair, table: pa.Table) -> pa.Table:
        seen = pc.unique(table.column(key))
        keys, vals, starts = _groups(table, key, value)
        folded = pa.table({key: keys, value: pa.array(_fold_runs(vals, starts, pair), pa.int64())})
        return _with_missing(seen, folded, key, value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pairwise(shipped_function(module, name))
        yield from _by_sorted_runs(batches, key, lambda t: finish(pair, t))

    return run


def _by_sorted_runs(batches, key: str, finish) -> Iterator[pa.RecordBatch]:
    """Apply ``finish`` to complete runs of equal keys of a key-sorted stream;
    the last run of each batch waits for the next one."""
    held: list[pa.Table] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch])
        keys = table.column(key)
        last = int(_run_starts(keys.combine_chunks())[-1])
        if last == 0 and (not held or held[0].column(key)[0].equals(keys[0])):
            held.append(table)
            continue
        yield from finish(pa.concat_tables([*held, table.slice(0, last)])).to_batches()
        held = [table.slice(last)]
    if held:
        yield from finish(pa.concat_tables(held)).to_batches()


def _aggregate_partition(module: str, name: str, key: str, value: str, carry_limit: int):
    """Map side of :func:`aggregate_with`: ``fn`` over each key's values (or
    over earlier partials, when partials are merged)."""

    def combine(table: pa.Table, fn) -> pa.Table:
        # Keys whose values are all null still need a (null) result.
        seen = pc.unique(table.column(key))
        keys, vals, starts = _groups(table, key, value)
        bounds = np.append(starts, len(vals))
        partial = [fn(vals[bounds[i]:bounds[i + 1]]) for i in range(len(starts))]
        return _with_missing(seen, pa.table({key: keys, value: pa.array(partial, pa.int64())}), key, value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = shipped_function(module, name)
        yield from _partial_stage(lambda t: combine(t, fn), key, carry_limit)(batches)

    return run


def _aggregate_sorted_runs(module: str, name: str, key: str, value: str):
    """Final stage: rows arrive sorted by key, so every key is one run of
    partial results; ``fn`` is called once per run, holding one run at a time."""

    def finish(fn, table: pa.Table) -> pa.Table:
        keys = table.column(key).combine_chunks()
        vals_all = table.column(value).combine_chunks()
        starts = _run_starts(keys)
        bounds = np.append(starts, table.num_rows)
        out = []
        for i in range(len(starts)):
            vals = pc.drop_null(vals_all.slice(bounds[i], bounds[i + 1] - bounds[i])).to_numpy()
            out.append(fn(vals.astype(np.int64, copy=False)) if len(vals) else None)
        return pa.table({key: keys.take(pa.array(starts)), value: pa.array(out, pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = shipped_function(module, name)
        yield from _by_sorted_runs(batches, key, lambda t: finish(fn, t))

    return run


def _aggregate_whole_groups(module: str, name: str, key: str, result: str, result_type: pa.DataType):
    """Rows ``(key, _value, _count)`` arrive sorted by key and value: one call of
    ``fn`` per key, on all its values; null for a key without any."""

    def finish(fn, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys = table.column(key).combine_chunks()
        starts = _run_starts(keys)
        out = []
        for start, end in zip(starts, np.append(starts[1:], table.num_rows)):
            run = table.slice(start, end - start)
            run = run.filter(pc.is_valid(run.column("_value")))
            values, counts = run.column("_value").to_numpy(), run.column("_count").to_numpy()
            out.append(fn(values, counts) if len(values) else None)
        return pa.table({key: keys.take(pa.array(starts)), result: pa.array(out, result_type)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = shipped_function(module, name)
        yield from _by_sorted_runs(batches, key, lambda t: finish(fn, t))

    return run


def _run_starts(keys: pa.Array) -> np.ndarray:
    """Start index of every run of equal keys (null equal to null, NaN to NaN)."""
    n = len(keys)
    if n == 0:
        return np.empty(0, np.int64)
    if n == 1:
        return np.zeros(1, np.int64)
    a, b = keys.slice(0, n - 1), keys.slice(1)
    diff = pc.fill_null(pc.not_equal(a, b), True)
    same = pc.and_(pc.is_null(a), pc.is_null(b))
    if pa.types.is_floating(keys.type):
        nan = [pc.fill_null(pc.is_nan(side), False) for side in (a, b)]
        same = pc.or_(same, pc.and_(*nan))
    change = pc.and_not(diff, same).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.nonzero(change)[0] + 1]).astype(np.int64)


# ---------------------------------------------------------------------------
# Driver-side operators.


def aggregate_with(
    spark: SparkSession,
    df: DataFrame,
    key: str,
    value: str,
    module_path: str,
    function: str,
    name: str = "total",
    result_type: str = "bigint",
    combine: bool = False,
    carry_limit: int = CARRY_LIMIT,
) -> DataFrame:
    """``(key, name)``: ``function`` of the shipped module over each key's
    non-null 64-bit ``value``s; null for a key without any.

    The function is called once per key as ``function(values, counts)`` and returns a
    ``result_type``.  With ``combine`` it is called as ``function(values)`` on parts of
    a group and again on the 64-bit results of the parts."""
    ship_library(spark)
    module = ship_module(spark, module_path)
    if not combine:
        pairs = df.groupBy(key, F.col(value).cast("bigint").alias("_value")).agg(F.count(F.lit(1)).alias("_count"))
        runs = pairs.repartition(F.col(key)).sortWithinPartitions(F.col(key).asc_nulls_first(), "_value")
        schema = StructType([df.schema[key], StructField(name, _parse_datatype_string(result_type))])
        arrow_type = to_arrow_type(schema[name].dataType)
        return runs.mapInArrow(_aggregate_whole_groups(module, function, key, name, arrow_type), schema)
    rows = df.select(key, F.col(value).cast("bigint").alias(value))
    schema = rows.schema
    partials = rows.mapInArrow(_aggregate_partition(module, function, key, value, carry_limit), schema)
    grouped = partials.repartition(F.col(key)).sortWithinPartitions(F.col(key).asc_nulls_first())
    final = grouped.mapInArrow(_aggregate_sorted_runs(module, function, key, value), schema)
    return final.withColumnRenamed(value, name)


def reduce_with(
    spark: SparkSession,
    df: DataFrame,
    key: str,
    value: str,
    module_path: str,
    function: str,
    name: str = "folded",
    carry_limit: int = CARRY_LIMIT,
) -> DataFrame:
    """``(key, name)``: each key's non-null 64-bit ``value``s folded pairwise by
    ``function`` of the shipped module, before and after the shuffle."""
    ship_library(spark)
    module = ship_module(spark, module_path)
    rows = df.select(key, F.col(value).cast("bigint").alias(value))
    schema = rows.schema
    partials = rows.mapInArrow(_reduce_partition(module, function, key, value, carry_limit), schema)
    grouped = partials.repartition(F.col(key)).sortWithinPartitions(F.col(key).asc_nulls_first())
    merged = grouped.mapInArrow(_reduce_sorted_runs(module, function, key, value), schema)
    return merged.withColumnRenamed(value, name)
