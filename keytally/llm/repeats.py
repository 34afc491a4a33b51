"""Removing passages that repeat anywhere earlier in a corpus, byte by byte.

Every window of ``WINDOW`` bytes belongs to the smallest k-gram hash in it, so equal
windows meet under the same hash, and neighbouring windows with the same one travel
as one piece.  Pieces whose whole content came earlier are repeats at once.  What is
left under hashes with several contents is sorted as suffixes, one bucket at a time.
A common line with different text around it puts more under its hash than one task
should hold; the windows of such pieces meet by a hash of all their bytes instead.
Windows that agree in their first and last bytes are told apart by the ranks of a
difference cover: a sparse sample of positions, sorted beforehand, of which any two
suffixes have members at the same distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.llm.common import add_columns, map_batches, merge_labels, stored

WINDOW, GRAM = 100, 24
#: A difference cover: every distance modulo PERIOD is a difference of two members.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
#: Pieces that a task remembers, about 60 MB.
MET = 300_000
#: Windows handled at once when cutting pieces, text bytes per sort, windows per bucket.
CHUNK, SORTED_BYTES, BUCKET = 1 << 20, 4 << 20, 1 << 17
#: Text bytes under one hash from which its windows are spread, windows hashed at once.
CROWDED, HASHED = 1 << 20, 1 << 19


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every ``GRAM``-byte sequence, built from those of 8 bytes."""
    grams = data.astype(np.uint64)
    for size in (1, 2, 4):
        grams = grams[:-size] | grams[size:] << np.uint64(8 * size)
    mixed = (grams ^ (grams >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    whole = mixed[:-16] * np.uint64(0xD6E8FEB86659FD93) + (mixed[8:-8] ^ (mixed[8:-8] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + (mixed[16:] >> np.uint64(7))
    return (whole ^ (whole >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)


def cut(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The pieces of a text: first window, number of windows and shared hash."""
    data = np.frombuffer(text, np.uint8)
    for base in range(0, len(data) - WINDOW + 1, CHUNK):
        hashes = gram_hashes(data[base : base + CHUNK + WINDOW - 1])
        least = hashes & ~np.uint64((1 << 21) - 1) | np.arange(len(hashes), dtype=np.uint64)
        span, want = 1, WINDOW - GRAM + 1
        while span * 2 <= want:
            least, span = np.minimum(least[:-span], least[span:]), span * 2
        if span < want:
            least = np.minimum(least[: span - want], least[want - span :])
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        at = (least[starts] & np.uint64((1 << 21) - 1)).astype(np.int64)
        yield starts + base, np.diff(starts, append=len(least)), hashes[at].view(np.int64)


def strings(text: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes from each position on, as one comparable value each."""
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, size)[at]).view(f"V{size}").ravel()


def repeated(text: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which of the ``windows``, positions in ``text`` given earliest first, equal an earlier one."""
    depth, found = WINDOW - PERIOD, np.zeros(len(windows), bool)
    cover = np.flatnonzero(np.isin(np.arange(len(text) - depth + 1) % PERIOD, COVER))
    rank = np.zeros(len(text), np.int64)
    rank[cover] = np.unique(strings(text, cover, depth), return_inverse=True)[1]
    first = strings(text, windows, 8).view(">u8").astype(np.uint64)
    by_first = np.argsort(first, kind="stable")
    edges = np.flatnonzero(np.diff(first[by_first], prepend=first[by_first[0]] ^ np.uint64(1)))
    bucket = 0
    while bucket < len(windows):
        after = edges[np.searchsorted(edges, bucket + BUCKET) :]
        end = int(after[0]) if len(after) else len(windows)
        members = np.sort(by_first[bucket:end])
        at, bucket = windows[members], end
        ends = np.concatenate(
            [strings(text, at + k, PERIOD).view(np.uint8).reshape(-1, PERIOD) for k in (0, depth)], axis=1
        )
        alike, count = np.unique(ends.view(f"V{2 * PERIOD}").ravel(), return_inverse=True, return_counts=True)[1:]
        tied = np.flatnonzero(count[alike] > 1)
        label = np.arange(len(members))
        for k in range(PERIOD):
            # Ends and this stretch of the cover together reach over the whole window.
            here = tied[np.isin((at[tied] + k) % PERIOD, COVER)]
            ranked = rank[at[here] + k]
            line = np.lexsort((ranked, alike[here]))
            here, ranked = here[line], ranked[line]
            same = (alike[here[1:]] == alike[here[:-1]]) & (ranked[1:] == ranked[:-1])
            merge_labels(label, here[:-1][same], here[1:][same])
        found[members[label != np.arange(len(label))]] = True
    return found


def runs(at: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of every run of neighbours in ``at`` that lie in the same piece."""
    if not len(at):
        return at, at
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(piece[at]) != 0)]))
    return at[new], np.concatenate([at[new[1:] - 1], at[-1:]])


def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the pieces asked for, by a 128-bit hash of their bytes (``high``, ``low``).

    Of equal windows hashed at once only the earliest is left to meet others.  The rest
    are ``known`` repeats, given as spans under their own place."""

    def solve(pieces: list[tuple[int, int, int]], digests: list[bytes]) -> pa.RecordBatch:
        owner, first, count = np.array(pieces, np.int64).T
        piece = np.repeat(np.arange(len(count)), count)
        key, start = owner[piece], first[piece] + np.arange(len(piece)) - (np.cumsum(count) - count)[piece]
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        order = np.lexsort((start, key, low, high))
        known = np.zeros(len(order), bool)
        known[order[1:]] = (np.diff(high[order]) == 0) & (np.diff(low[order]) == 0)
        new = np.flatnonzero(~known)
        begin, last = runs(np.flatnonzero(known), piece)
        return pa.RecordBatch.from_pydict(
            {
                "high": np.concatenate([high[new], key[begin]]),
                "low": np.concatenate([low[new], start[begin]]),
                "known": np.repeat([False, True], [len(new), len(begin)]),
                "key": np.concatenate([key[new], key[begin]]),
                "start": np.concatenate([start[new], start[begin]]),
                "end": np.concatenate([start[new], start[last]]) + WINDOW,
            }
        )

    pieces, digests = [], []
    for batch in batches:
        for owner, body, wanted in zip(*(batch.column(i).to_pylist() for i in range(3))):
            for w in wanted:
                pieces.append((owner, w["start"], w["windows"]))
                digests += [xxhash.xxh3_128_digest(body[a : a + WINDOW]) for a in range(w["start"], w["start"] + w["windows"])]
                if len(digests) >= HASHED:
                    yield solve(pieces, digests)
                    pieces, digests = [], []
    if pieces:
        yield solve(pieces, digests)


def sort_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among pieces that arrive ordered by hash, a bounded load of whole hashes at a time."""

    def solve(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by([("key", "ascending"), ("start", "ascending")])
        keys, start, count = (table[c].to_numpy() for c in ("key", "start", "windows"))
        texts = table["piece"].to_pylist()
        base = np.cumsum([0, *map(len, texts)])[:-1]
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        piece = np.repeat(np.arange(len(keys)), count)
        place = start[piece] + inside
        order = np.lexsort((place, keys[piece]))
        flags = np.zeros(len(order), bool)
        flags[order] = repeated(np.frombuffer(b"".join(texts), np.uint8), (base[piece] + inside)[order])
        first, last = runs(np.flatnonzero(flags), piece)
        return pa.RecordBatch.from_pydict({"key": keys[piece[first]], "start": place[first], "end": place[last] + WINDOW})

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= SORTED_BYTES:
            table = pa.Table.from_batches(held)
            shared = table["hash"].to_numpy()
            cut_at = int(np.searchsorted(shared, shared[-1]))  # the last hash may go on
            if cut_at:
                yield solve(table.slice(0, cut_at))
                held = table.slice(cut_at).to_batches()
    if held:
        yield solve(pa.Table.from_batches(held))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Removes every byte that a ``WINDOW``-byte string covers which also starts earlier:
    in a text with a smaller key, or earlier in the same one.

    Texts count as UTF-8 bytes, null as empty; matches never cross texts and are judged
    on the input.  Keys must be unique.  Returns one row per text: ``key``, ``n_bytes``,
    ``removed`` (maximal spans, end exclusive) and ``kept``, the remaining bytes."""
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A piece that this task has met under a smaller key or start is a repeat already.
        # It then travels on its own instead of joining all others of its hash.
        met: dict[tuple[int, int], tuple[int, int]] = {}
        for batch in batches:
            for owner, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for start, count, shared in cut(body or b""):
                    ends = (start + count + WINDOW - 1).tolist()
                    content = [xxhash.xxh3_64_intdigest(body[a:b]) for a, b in zip(start.tolist(), ends)]
                    copy = []
                    if len(met) > MET:
                        met.clear()
                    for found in zip(zip(shared.tolist(), content), start.tolist()):
                        place = (owner, found[1])
                        earliest = met.setdefault(found[0], place)
                        copy.append(earliest < place)
                        if place < earliest:
                            met[found[0]] = place
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(start), owner)), pa.array(start), pa.array(count), pa.array(shared), pa.array(np.array(content, np.uint64).view(np.int64)), pa.array(copy)],
                        names=["key", "start", "windows", "hash", "content", "known"],
                    )

    small = stored(map_batches(texts, pieces, "key long, start long, windows long, hash long, content long, known boolean"), "cuts")
    load = F.sum(F.col("windows") + WINDOW - 1)
    crowded = stored(small.where("not known").groupBy("hash").agg(load.alias("load")).where(F.col("load") > CROWDED).select("hash", F.lit(True).alias("crowded")), "crowded")
    small = small.join(crowded, "hash", "left").withColumn("crowded", F.col("crowded").isNotNull())
    # Under a crowded hash only equal pieces need to meet.
    meet = F.when(F.col("known"), F.xxhash64("key", "start")).when(F.col("crowded"), F.xxhash64("hash", "content")).otherwise(F.col("hash"))
    small = small.withColumn("meet", meet)
    same = Window.partitionBy("meet", "content").orderBy("key", "start")
    shared = Window.partitionBy("meet")
    marked = (
        small.repartition("meet")
        .withColumn("copy", F.col("known") | (F.row_number().over(same) > 1))
        .withColumn("mixed", F.col("crowded") | (F.min("content").over(shared) != F.max("content").over(shared)))
    )
    found = stored(marked.where("copy or mixed").drop("content", "mixed", "known", "meet"), "pieces")

    def ask(wanted: DataFrame) -> DataFrame:
        asked = wanted.groupBy(F.col("key").alias("k")).agg(F.collect_list(F.struct("start", "windows", "hash")).alias("asked"))
        return texts.join(asked, F.col("key") == F.col("k")).select("key", "text", "asked")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner, body, wanted in zip(*(batch.column(i).to_pylist() for i in range(3))):
                columns = {c: [w[c] for w in wanted] for c in ("start", "windows", "hash")}
                cuts = [body[a : a + n + WINDOW - 1] for a, n in zip(columns["start"], columns["windows"])]
                yield pa.RecordBatch.from_pydict({"key": [owner] * len(wanted), **columns, "piece": cuts})

    cuts = map_batches(ask(found.where("not copy and not crowded")), fetch, "key long, start long, windows long, hash long, piece binary")
    sorted_out = map_batches(cuts.repartition("hash").sortWithinPartitions("hash"), sort_pieces, "key long, start long, end long")
    hashed = map_batches(ask(found.where("not copy and crowded")), hash_windows, "high long, low long, known boolean, key long, start long, end long")
    equal = Window.partitionBy("known", "high", "low").orderBy("key", "start")
    met = hashed.withColumn("n", F.row_number().over(equal)).where("known or n > 1").select("key", "start", "end")
    spans = found.where("copy").select("key", "start", (F.col("start") + F.col("windows") + WINDOW - 1).alias("end")).unionAll(sorted_out).unionAll(met)
    per_text = spans.groupBy(F.col("key").alias("k")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def keep(batch: pa.RecordBatch) -> list[pa.Array]:
        removed, kept = [], []
        for body, found_spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            body, merged = body or b"", []
            for span in found_spans or ():
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(dict(span))
            edges = [0, *(x for m in merged for x in (m["start"], m["end"])), len(body)]
            removed.append(merged)
            kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])))
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return [pa.array(removed, spans_type), pa.array(kept, pa.binary())]

    joined = texts.join(per_text, F.col("key") == F.col("k"), "left").select("key", "text", "spans", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return add_columns(joined, keep, "removed array<struct<start:long,end:long>>, kept binary").select(
        F.col("key").alias(key), "n_bytes", "removed", "kept"
    )
