"""Near-duplicate embeddings: all pairs whose cosine reaches a threshold, exactly.

Equal vectors are compared once.  The rest is dealt into tiles around pivots; a
vector also visits the tiles of earlier pivots that are close enough, by the
triangle inequality of angles, to hold a partner.  Visitors come in blocks, and a
tile meets each block on its own, so that no task holds more than a tile and a block.
There, products of vectors rounded to 8-bit integers come first.  Each vector's rounding error bounds
how far they can be off, and only pairs that may reach the threshold are
recomputed in double precision.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.common import components, group_links, map_batches, merge_labels, stored
from keytally.llm.vectors import matrix, usable
from keytally.operators.shipping import ship_library

#: Vectors that a tile is meant to own and a block of visitors to hold, pivots at most,
#: rows and columns compared at once.
TILE, PIVOTS, ROWS, COLUMNS = 8192, 4096, 1024, 8192


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, by way of their largest part so that nothing overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def quantise(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers (held as floats, whose sums of products stay exact), the scale of
    each row and the length of its rounding error."""
    scale = np.abs(rows).max(axis=1, initial=0) / 127
    small = np.rint(rows / scale[:, None]).astype(np.int8)
    return small.astype(np.float32), scale, np.sqrt(((rows - small * scale[:, None]) ** 2).sum(axis=1))


def close_pairs(left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors with a product of ``least`` or more, block by block."""
    (a, a_scale, a_off), (b, b_scale, b_off) = quantise(left), quantise(right)
    for start, across in product(range(0, len(left), ROWS), range(0, len(right), COLUMNS)):
        rows, columns = slice(start, start + ROWS), slice(across, across + COLUMNS)
        rough = (a[rows] @ b[columns].T) * a_scale[rows, None] * b_scale[columns]
        # |xy - x'y'| <= |x - x'||y| + |x'||y - y'|, where |y| = 1 and |x'| <= 1 + |x - x'|
        maybe = rough + a_off[rows, None] + (1 + a_off[rows, None]) * b_off[columns] >= least - 1e-9
        i, j = np.nonzero(maybe)
        if len(i) > maybe.size // 16:
            i, j = np.nonzero(left[rows] @ right[columns].T >= least)
            yield i + start, j + across
            continue
        for part in range(0, len(i), 1 << 17):
            x, y = i[part : part + (1 << 17)] + start, j[part : part + (1 << 17)] + across
            sure = np.einsum("ij,ij->i", left[x], right[y]) >= least
            yield x[sure], y[sure]


def deal(nodes: np.ndarray, parts: int, seed: int) -> np.ndarray:
    """A part from 0 to ``parts`` - 1 for every node, independent between seeds."""
    mixed = (nodes.astype(np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)


def near_vectors(vectors: DataFrame, least: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links all rows whose vectors have a cosine of ``least`` (above 0) or more.

    Returns one row per row: ``key``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest key reachable, itself included) and ``kept``, true
    for the row that stands for its component.  Vectors that are null, zero or hold null
    or non-finite values link with nothing, nor do vectors of different lengths."""
    good = usable(vector) & F.exists(F.col(vector), lambda x: x != 0) & F.col(key).isNotNull()
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.when(good, F.col(vector)).cast("array<double>").alias("v"))
    distinct = stored(
        rows.where("v is not null").groupBy("v").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors"
    )
    total = distinct.count()
    cells = min(PIVOTS, -(-total // TILE))
    chosen = distinct.orderBy(F.xxhash64("node")).limit(cells).select("v").toArrow()["v"].to_pylist() if cells > 1 else []
    pivots = {d: unit(np.array([v for v in chosen if len(v) == d])) for d in {len(v) for v in chosen}}
    reach = np.arccos(least) + 1e-6

    def angles(points: np.ndarray) -> np.ndarray:
        centres = pivots.get(points.shape[1])
        return np.zeros((len(points), 1)) if centres is None else np.arccos(np.clip(points @ centres.T, -1, 1))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
            for d in np.unique(sizes):
                some = batch.filter(pa.array(sizes == d))
                far = angles(unit(matrix(some.column(0))))
                cell = far.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, pa.array(np.full(len(cell), int(d))), pa.array(cell), pa.array(far.min(axis=1))],
                    names=["v", "node", "copies", "d", "cell", "away"],
                )

    located = stored(map_batches(distinct, locate, "v array<double>, node long, copies long, d long, cell long, away double"), "cells")
    # One row per cell, so few by construction.
    tiles: dict[int, list[tuple[int, float, int]]] = {}
    for r in located.groupBy("d", "cell").agg(F.max("away").alias("away"), F.count("*").alias("n")).orderBy("d", "cell").collect():
        tiles.setdefault(r.d, []).append((r.cell, r.away, -(-r.n // TILE)))

    def meetings(batch: pa.RecordBatch) -> Iterator[tuple[int, int, pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Length and tile, the batch's vectors of that length, and which of them the tile owns or is visited by."""
        for d in np.unique(batch.column(3).to_numpy()):
            some = batch.filter(pa.array(batch.column(3).to_numpy() == d))
            home, nodes = some.column(4).to_numpy(), some.column(1).to_numpy()
            far, first = angles(unit(matrix(some.column(0)))), 0
            for cell, radius, parts in tiles[int(d)]:
                mine = deal(nodes, parts, 1)
                for p in range(parts):
                    own = (home == cell) & (mine == p)
                    guest = ((home > cell) & (far[:, cell] <= radius + reach)) | ((home == cell) & (mine > p))
                    yield int(d), first + p, some, own, guest
                first += parts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        guests: Counter[tuple[int, int]] = Counter()
        for batch in batches:
            for d, tile, _, _, guest in meetings(batch):
                guests[d, tile] += int(guest.sum())
        yield pa.RecordBatch.from_pydict(
            {"d": [d for d, _ in guests], "tile": [t for _, t in guests], "n": list(guests.values())},
            pa.schema([("d", pa.int64()), ("tile", pa.int64()), ("n", pa.int64())]),
        )

    # One row per tile.  A tile without others of its length has no visitors.
    blocks: dict[tuple[int, int], int] = {}
    if any(len(cells_of) > 1 or cells_of[0][2] > 1 for cells_of in tiles.values()):
        guests = map_batches(located, count, "d long, tile long, n long").groupBy("d", "tile").agg(F.sum("n").alias("n"))
        blocks = {(r.d, r.tile): -(-r.n // TILE) for r in guests.where(F.col("n") > TILE).collect()}

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for d, tile, some, own, guest in meetings(batch):
                parts = blocks.get((d, tile), 1)
                block = deal(some.column(1).to_numpy(), parts, 2)
                for k in range(parts):
                    who = np.flatnonzero(own | (guest & (block == k)))
                    if len(who):
                        picked = some.take(pa.array(who))
                        yield pa.RecordBatch.from_arrays(
                            [picked.column(3), pa.array(np.full(len(who), tile)), pa.array(np.full(len(who), k)), *picked.columns[:3], pa.array(own[who])],
                            names=["d", "tile", "block", "v", "node", "copies", "own"],
                        )

    def link(tile: pa.Table) -> pa.Table:
        own = tile["own"].to_numpy()
        tile = tile.take(pa.array(np.argsort(~own, kind="stable")))  # the tile's own vectors first
        points, nodes, copies, mine = unit(matrix(tile["v"])), tile["node"].to_numpy(), tile["copies"].to_numpy(), int(own.sum())
        label, links = np.arange(len(points)), np.zeros(len(points), np.int64)
        # The tile's own vectors meet each other along with the first block only.
        others = mine if tile["block"][0].as_py() else 0
        for i, j in close_pairs(points[:mine], points[others:], least):
            once = i < j + others
            i, j = i[once], j[once] + others
            merge_labels(label, i, j)
            links += np.bincount(i, copies[j], len(links)).astype(np.int64) + np.bincount(j, copies[i], len(links)).astype(np.int64)
        some = links > 0
        edges = group_links(nodes, label)
        return pa.table(
            {
                "node": np.concatenate([nodes[some], edges["a"].to_numpy()]),
                "links": np.concatenate([links[some], np.zeros(len(edges), np.int64)]),
                "other": np.concatenate([nodes[some], edges["b"].to_numpy()]),
            }
        )

    ship_library(vectors.sparkSession)
    visits = map_batches(located, visit, "d long, tile long, block long, v array<double>, node long, copies long, own boolean")
    found = stored(visits.groupBy("d", "tile", "block").applyInArrow(link, "node long, links long, other long"), "links")
    groups = components(found.select("node", "other"))
    named = (
        distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups, "node", "left")
        .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    return rows.join(named, "v", "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )
