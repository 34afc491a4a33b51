"""Exact search for the vectors with the highest inner product to each query.

Candidates lie in tiles, stored by dimension.  Scores are accumulated one block of
dimensions at a time; what the remaining dimensions can still add is bounded by the
product of the remaining lengths, and candidates that cannot reach the best k any
more are dropped from the tile before the next block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytally.llm.vectors import matrix, usable
from keytally.operators.shipping import ship_library

#: Candidates per tile, queries that meet a tile at once, dimensions per block.
TILE, QUERIES, DIMENSIONS = 8192, 4096, 16


def rest_lengths(rows: np.ndarray) -> np.ndarray:
    """For each block of dimensions, every row's length in the dimensions after it."""
    squares = np.add.reduceat(rows**2, np.arange(0, rows.shape[1], DIMENSIONS), axis=1)
    after = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1] - squares
    return np.sqrt(np.maximum(after, 0)).T


def best_in_tile(query: np.ndarray, own: int, k: int, columns: np.ndarray, ids: np.ndarray, query_rest: np.ndarray, rests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best candidates (more on ties) for one query."""
    alive = np.flatnonzero(ids != own)
    score = np.zeros(len(alive))
    for block, start in enumerate(range(0, len(query), DIMENSIONS)):
        part = slice(start, start + DIMENSIONS)
        score = score + query[part] @ (columns[part] if len(alive) == columns.shape[1] else columns[part][:, alive])
        if len(alive) > k:
            slack = query_rest[block] * rests[block][alive]
            # The k-th best score that is certain; rounding is allowed for.
            floor = np.partition(score - slack, -k)[-k]
            keep = score + slack >= floor - 1e-9 * (1 + abs(floor))
            alive, score = alive[keep], score[keep]
    return ids[alive], score


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row where ``is_query`` holds.

    ``vector`` holds whole numbers, small enough for exact sums in double precision.
    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``; ties go to the smaller
    key, and a query with fewer candidates gets them all.  Vectors that are null or hold
    null or non-finite values take no part, nor do rows with a null key; vectors of
    different lengths never meet, and a row never meets its own key."""
    rows = vectors.where(usable(vector) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.size(vector).alias("d"), is_query.alias("q")
    )
    total = rows.agg(F.count("*"), F.count_if("q")).first()
    tiles, blocks = (max(1, -(-n // size)) for n, size in zip(total, (TILE, QUERIES)))
    place = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("id", "v", "d", place(tiles, 1).alias("t"), every(blocks).alias("b"))
    queries = rows.where("q").select("id", "v", "d", place(blocks, 2).alias("b"), every(tiles).alias("t"))

    def search(tile: pa.Table, asked: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "id": [], "score": []}
        if tile.num_rows and asked.num_rows:
            ids, points, wanted = tile["id"].to_numpy(), matrix(tile["v"]), matrix(asked["v"])
            columns = np.ascontiguousarray(points.T)
            rests, query_rests = (rest_lengths(m) if m.shape[1] else np.zeros((0, len(m))) for m in (points, wanted))
            for i, own in enumerate(asked["id"].to_numpy()):
                near, score = best_in_tile(wanted[i], own, k, columns, ids, query_rests[:, i], rests)
                best = np.lexsort((near, -score))[:k]
                found["query_id"].append(np.full(len(best), own))
                found["id"].append(near[best])
                found["score"].append(score[best].astype(np.int64))
        return pa.table({n: np.concatenate([np.zeros(0, np.int64), *x]) for n, x in found.items()})

    ship_library(vectors.sparkSession)
    found = candidates.groupBy("d", "t", "b").cogroup(queries.groupBy("d", "t", "b")).applyInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
    )
