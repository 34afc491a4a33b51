"""Near-duplicate documents by SimHash fingerprints, linked exactly by Hamming distance.

A fingerprint has a bit set where more than half of a text's shingle hashes have
it.  Pairs within the allowed distance are found with vantage-point trees.  A tree
over a small sample splits all fingerprints into shards by their distance to the
vantage points; a fingerprint near a boundary also visits the shards across it, as
the triangle inequality allows partners there.  A shard's own fingerprints and its
visitors come in bounded blocks, every two of which meet in a task.  There they split
further by the same rule until the parts are small enough to compare directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.common import add_columns, components, group_links, map_batches, merge_labels, stored
from keytally.operators.shipping import ship_library

#: Distinct fingerprints that one shard is meant to own, and those that meet its own at once.
SHARD, MET = 25_000, 200_000
#: Fingerprints sampled to place the vantage points: one in eight, this many at most.
SAMPLE = 20_000
#: Comparisons done at once.
BLOCK = 1 << 22


def fingerprint(text: bytes, words: int) -> int:
    """The SimHash of a UTF-8 text over its ``words``-word shingles, as a signed 64-bit integer.

    A-Z are lower-cased and words end at ASCII white space.  A shorter text is one
    shingle; a text without words has fingerprint 0."""
    parts = text.lower().split()
    if not parts:
        return 0
    shingles = zip(*(parts[i:] for i in range(min(words, len(parts)))))
    digest, total, ones = xxhash.xxh64_intdigest, 0, np.zeros(64, np.int64)
    while chunk := [digest(b" ".join(s), 42) for s, _ in zip(shingles, range(1 << 16))]:
        bits = np.unpackbits(np.array(chunk, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(chunk)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def add_fingerprints(df: DataFrame, text: str = "text", words: int = 3, out: str = "fingerprint") -> DataFrame:
    """Adds the 64-bit fingerprint of every whole text; null counts as empty."""
    at = df.columns.index(text)

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(at).cast(pa.binary()).to_pylist()
        return [pa.array([fingerprint(t or b"", words) for t in texts], pa.int64())]

    return add_columns(df, make, f"`{out}` long")


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def vantage(points: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and the median distance to it; None if no split is possible.

    Of a few spread-out points, the one whose boundary is crossed least is taken."""
    best = None
    for point in points[:: max(1, len(points) // 8)][:8]:
        far = distance(points, point)
        radius = int(np.median(far))
        inside = np.count_nonzero(far <= radius)
        if inside == len(points):
            radius -= 1
            inside = np.count_nonzero(far <= radius)
        if inside:
            near = np.count_nonzero(np.abs(far.astype(np.int16) - radius) <= 2) + abs(2 * inside - len(points))
            if best is None or near < best[0]:
                best = near, point, radius
    return best and best[1:]


def plant(sample: np.ndarray, leaves: int) -> list[tuple[int, int, int, int]]:
    """A vantage-point tree with about ``leaves`` leaves over ``sample``: nodes of
    (vantage point, radius, inner child, outer child); a child below 0 is shard ~child."""
    nodes: list[tuple[int, int, int, int]] = []
    shards = iter(range(1 << 30))

    def grow(points: np.ndarray, want: int) -> int:
        split = vantage(points) if want > 1 and len(points) > 1 else None
        if split is None:
            return ~next(shards)
        at = len(nodes)
        nodes.append((0, 0, 0, 0))
        inner = distance(points, split[0]) <= split[1]
        nodes[at] = (int(split[0]), split[1], grow(points[inner], want // 2), grow(points[~inner], want - want // 2))
        return at

    grow(sample, leaves)
    return nodes


def visits(nodes: list, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shard: the points that must visit it, and which of them it owns."""
    stack = [(0 if nodes else ~0, np.arange(len(points)), np.ones(len(points), bool))]
    while stack:
        at, who, own = stack.pop()
        if not len(who):
            continue
        if at < 0:
            yield ~at, who, own
            continue
        point, radius, inner, outer = nodes[at]
        far = distance(points[who], np.uint64(point)).astype(np.int16)
        for child, inside, near in ((inner, far <= radius, far - reach <= radius), (outer, far > radius, far + reach > radius)):
            stack.append((child, who[near], (own & inside)[near]))


def meetings(points: np.ndarray, own: np.ndarray, owners: int, guests: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Deals what visits a shard into ``owners`` blocks of its own points and ``guests`` blocks of all.

    For every two blocks: their number, the points that meet there, and which of those the
    shard's block owns.  Each owned point meets every point once at least."""
    mixed = points * np.uint64(0x9E3779B97F4A7C15)
    owner, guest = (mixed >> np.uint64(40)) % np.uint64(owners), (mixed >> np.uint64(16) & np.uint64(0xFFFFFF)) % np.uint64(guests)
    for a in range(owners):
        mine = own & (owner == a)
        for b in range(guests):
            here = np.flatnonzero(mine | (guest == b))
            yield a * guests + b, here, mine[here]


def link_shard(points: np.ndarray, own: np.ndarray, reach: int) -> np.ndarray:
    """Groups of ``points`` connected by links that start at an owned point."""
    label = np.arange(len(points))
    stack = [(np.flatnonzero(own), np.arange(len(points)))]
    while stack:
        mine, others = stack.pop()
        split = vantage(points[mine]) if len(mine) > 256 else None
        if split is None:
            step = max(1, BLOCK // max(1, len(others)))
            for start in range(0, len(mine), step):
                rows = mine[start : start + step]
                i, j = np.nonzero(distance(points[rows][:, None], points[others][None, :]) <= reach)
                merge_labels(label, rows[i], others[j])
            continue
        far, away = (distance(points[x], split[0]).astype(np.int16) for x in (mine, others))
        inside = far <= split[1]
        stack.append((mine[inside], others[away - reach <= split[1]]))
        stack.append((mine[~inside], others[away + reach > split[1]]))
    return label


def link_fingerprints(prints: DataFrame, reach: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect the nodes of all fingerprints within ``reach`` bits.

    ``prints`` holds distinct fingerprints: ``fingerprint`` and ``node``, both 64-bit."""
    total = prints.count()
    leaves = -(-total // SHARD)
    share = min(0.125, SAMPLE / max(total, 1))
    rows = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < int(share * (1 << 20))) if leaves > 1 else None
    sample = rows.select("fingerprint").limit(2 * SAMPLE).toPandas()["fingerprint"].to_numpy(np.int64) if leaves > 1 else np.array([], np.int64)
    nodes = plant(np.sort(sample).view(np.uint64), leaves) if leaves > 1 else []

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            rows = [{"shard": shard, "own": int(own.sum()), "met": len(who)} for shard, who, own in visits(nodes, points, reach)]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    # One small record per shard; there are at most as many shards as sampled fingerprints.
    sizes = map_batches(prints.select("fingerprint"), tally, "shard long, own long, met long").groupBy("shard").agg(F.sum("own"), F.sum("met"))
    blocks = {shard: (-(-own // (2 * SHARD)) or 1, -(-met // MET)) for shard, own, met in sizes.collect()}

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False)
            ids = batch.column(1).to_numpy(zero_copy_only=False)
            for shard, who, own in visits(nodes, points.view(np.uint64), reach):
                for block, here, mine in meetings(points[who].view(np.uint64), own, *blocks[shard]):
                    at = who[here]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), shard)), pa.array(np.full(len(at), block)), pa.array(points[at]), pa.array(ids[at]), pa.array(mine)],
                        names=["shard", "block", "fingerprint", "node", "own"],
                    )

    def link(group: pa.Table) -> pa.Table:
        points = group["fingerprint"].to_numpy().view(np.uint64)
        return group_links(group["node"].to_numpy(), link_shard(points, group["own"].to_numpy(), reach))

    ship_library(prints.sparkSession)
    routed = map_batches(prints.select("fingerprint", "node"), route, "shard long, block long, fingerprint long, node long, own boolean")
    return routed.groupBy("shard", "block").applyInArrow(link, "a long, b long")


def near_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, reach: int = 2
) -> DataFrame:
    """Groups documents whose fingerprints are connected by steps of at most ``reach`` bits.

    Returns one row per row of ``docs``: ``key``, ``fingerprint`` (signed 64-bit) and
    ``component_id``, the smallest key reachable, itself included.  Null and empty
    texts have fingerprint 0 and link like any other.  Rows that repeat a key are grouped
    each by its own text; a null key never names a group.  Other columns are ignored."""
    prints = stored(
        add_fingerprints(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), words=words).drop("text"),
        "fingerprints",
    )
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("node")).where("node is not null"), "distinct")
    found = components(link_fingerprints(nodes, reach))
    named = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select(F.col("key").alias(key), "fingerprint", "component_id")
