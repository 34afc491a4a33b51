"""Mixing sources to target weights, in fixed-length blocks of words.

Each source's documents form one stream of words, cut into blocks.  Every output
shard draws how many blocks it takes from each source, in the task that makes the
shard; a source's draws are numbered through, and a pseudorandom permutation of its block numbers says which
block each draw takes, so that no block comes again before all others have come.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.common import add_columns, map_batches, running_offsets, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Words per block, and blocks per output shard on average.
BLOCK, SHARD = 32, 8192


@dataclass
class Source:
    """One source: its words, its target, its blocks and the blocks to draw."""

    name: str | None
    size: int
    target: float = 0.0
    blocks: int = 0
    draws: int = 0


def set_targets(sources: list[Source], weights: tuple[float, ...], cap: float) -> None:
    """Shares out all words by weight; what a source would get beyond ``cap`` times its
    size goes to the others by weight, until none exceeds it."""
    left, open_ = float(sum(s.size for s in sources)), {i: weights[i % len(weights)] for i in range(len(sources))}
    while open_:
        unit = left / sum(open_.values())
        full = [i for i, w in open_.items() if unit * w > cap * sources[i].size]
        if not full:
            for i, w in open_.items():
                sources[i].target = unit * w
            break
        for i in full:
            sources[i].target = cap * sources[i].size
            left -= sources[i].target
            del open_[i]


def draw_counts(
    draws: np.ndarray, shards: int, seed: int, first: int, last: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """What the output shards from ``first`` to before ``last`` take from each source.

    Every source's ``draws`` fall on all ``shards`` by a multinomial draw.  It is made by
    halving the shards again and again, each half taking a binomial share, so that every
    task finds the same counts for its shards without those of the others.  Gives per shard
    the sources it takes from, how many draws of theirs went to earlier shards, and how many it takes."""
    some = np.flatnonzero(draws)
    stack = [(0, shards, some, np.zeros(len(some), np.int64), draws[some])]
    while stack:
        low, high, who, given, n = stack.pop()
        if high <= first or low >= last:
            continue
        if high - low == 1:
            yield low, who, given, n
            continue
        middle = (low + high) // 2
        left = np.random.default_rng([seed, low, high]).binomial(n, (middle - low) / (high - low))
        for a, b, before, own in ((middle, high, given + left, n - left), (low, middle, given, left)):
            some = own > 0
            stack.append((a, b, who[some], before[some], own[some]))


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1 per ``key``, applied to ``index``.

    A four-round Feistel network over the next power of four, repeated while the
    result lies outside."""
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask, out, todo = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(4):
            mixed = (right + key[todo] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask[todo])
        out[todo] = left << half[todo] | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def count_words(text: str | F.Column) -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(
    sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), cap: float = 3, block: int = BLOCK, seed: int = 1
) -> tuple[list[Source], DataFrame]:
    """Draws blocks from documents given as ``key``, ``source`` and ``size`` in words.

    Sources by code point, null last, take the ``weights`` in turn.  Returns the
    sources (one small record each, held on the driver) and the draws: ``shard`` and
    ``slot`` of the output, ``round`` (how often the source's blocks had all been used
    before), and the words taken: ``key``, ``first`` word and number of ``words``.
    Keys must be unique; documents without words are never drawn; reruns agree."""
    spark = sized.sparkSession
    totals = [Source(r.source, r.size) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    sources = sorted(totals, key=lambda s: (s.name is None, s.name or ""))
    set_targets(sources, weights, cap)
    for s in sources:
        s.blocks = -(-s.size // block)
        s.draws = min(round(s.target * s.blocks / s.size), int(cap * s.blocks)) if s.size else 0
    numbers = spark.createDataFrame([(s.name, i) for i, s in enumerate(sources)], "source string, number int")
    numbered = sized.where("size > 0").join(numbers, sized["source"].eqNullSafe(numbers["source"])).select("number", "key", "size")
    at = running_offsets(numbered, "number", "key", "size", "offset")
    pieces = at.select(
        "number", "key", "size", "offset",
        F.explode(F.sequence(F.floor(F.col("offset") / block), F.floor((F.col("offset") + F.col("size") - 1) / block))).alias("block"),
    ).select(
        "number", "block", "key",
        F.greatest(F.col("block") * block - F.col("offset"), F.lit(0)).alias("first"),
        F.least((F.col("block") + 1) * block - F.col("offset"), F.col("size")).alias("last"),
    )
    draws, sizes = (np.array([getattr(s, name) for s in sources], np.int64) for name in ("draws", "blocks"))
    shards = -(-int(draws.sum()) // SHARD)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            wanted = b.column(0).to_numpy()
            for shard, who, given, n in draw_counts(draws, shards, seed, wanted[0], wanted[-1] + 1) if len(wanted) else ():
                number = np.repeat(who, n)
                slot = np.arange(len(number)) + np.repeat(given - (np.cumsum(n) - n), n)
                blocks = sizes[number]
                turn = slot // blocks
                chosen = permute(slot % blocks, blocks, (number + 1000003 * turn + seed).astype(np.uint64))
                yield pa.RecordBatch.from_pydict(
                    {"shard": np.full(len(number), shard), "number": number.astype(np.int32), "slot": slot, "round": turn, "block": chosen}
                )

    made = spark.range(0, shards, 1, max(1, min(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))))
    chosen = map_batches(made, choose, "shard long, number int, slot long, round long, block long")
    # Spark judges the draws by the few shards that they come from; both sides grow with the input.
    drawn = chosen.hint("merge").join(pieces, ["number", "block"]).select(
        "shard", "slot", "round", "key", "first", (F.col("last") - F.col("first")).alias("words")
    )
    return sources, drawn


def mixed_texts(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The mix as documents: one row per document and round, its text cut to the words taken.

    Texts taken whole stay as they are; stretches of a cut text are joined by a line
    break.  Other columns are kept, and documents not drawn are left out."""
    import re

    sized = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), count_words(text).alias("size")), "sizes")
    _, drawn = mix(sized, **options)
    taken = drawn.groupBy("key", F.col("round").alias("_round")).agg(F.sort_array(F.collect_list(F.struct("first", "words"))).alias("_taken"))
    joined = docs.join(taken.withColumnRenamed("key", "_key"), docs[key] == F.col("_key")).drop("_key", "_round")
    at, cuts, word = docs.columns.index(text), len(docs.columns), re.compile(WORD)

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for body, pieces in zip(batch.column(at).to_pylist(), batch.column(cuts).to_pylist()):
            spans = [m.span() for m in word.finditer(body)]
            runs: list[list[int]] = []
            for p in pieces:
                if runs and runs[-1][1] == p["first"]:
                    runs[-1][1] += p["words"]
                else:
                    runs.append([p["first"], p["first"] + p["words"]])
            whole = runs == [[0, len(spans)]]
            out.append(body if whole else "\n".join(body[spans[a][0] : spans[b - 1][1]] for a, b in runs))
        return [pa.array(out, pa.string())]

    return add_columns(joined, make, f"`{text}` string").select(*[f"`{c}`" for c in docs.columns])
