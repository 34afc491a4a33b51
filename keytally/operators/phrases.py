"""Phrase and nearness search over tokenized texts.

The index holds, for every word, the positions where it stands.  Texts are indexed in
blocks: within a block all tokens are numbered on, with a gap after each text wider than
any distance searched for, so that no match runs from one text into the next.  A word's
positions in a block are one ascending list, stored as differences.  The index is ordered
by word, so a search reads the lists of its own words only.

A search brings the wanted lists together block by block and follows all phrases at once
along a tree of their words.  Its work grows with the words' occurrences and the matches,
not with the number of phrases times the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.operators.shipping import ship_library
from keytally.session import stored

#: Tokens of a block, as far as whole texts allow.
BLOCK = 1 << 20
#: How far apart neighbouring words of a phrase may stand to be near.
REACH = 5
#: Phrases searched for in one pass over the index: their words and tree go to every task.
PHRASES = 200_000

_INDEX = "block long, word string, gaps array<int>, files array<string>, owners array<int>"


def build_index(texts: DataFrame, folder: str, tokens: str = "tokens", file: str = "path") -> None:
    """Writes the index of ``texts`` to the new ``folder``: word positions of the token
    lists ``tokens``, and which ``file`` each text belongs to.  A null list has no tokens."""
    ship_library(texts.sparkSession)
    rows = texts.select(F.coalesce(F.col(tokens), F.array().cast("array<string>")).alias("tokens"), F.col(file).alias("file"))
    lists = stored(rows.mapInArrow(_index_blocks, _INDEX), "blocks")
    # Texts' own rows have no word.  They are few but long, so they stay where they are:
    # ordered by word, all of them would meet in one task.
    lists.where("word IS NULL").write.option("compression", "zstd").parquet(f"{folder}/texts")
    words = lists.where("word IS NOT NULL").repartitionByRange("word", "block").sortWithinPartitions("word", "block")
    words.write.option("compression", "zstd").parquet(f"{folder}/words")


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        ends = np.cumsum(batch.column(0).value_lengths().to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK, "right")))
            yield _index_block(block, batch.slice(start, stop - start))
            block, start = block + 1, stop


def _index_block(block: int, texts: pa.RecordBatch) -> pa.RecordBatch:
    """One row per word with its positions, and one with the first position of each text, the
    block's distinct files, and which of them each text belongs to."""
    lengths = texts.column(0).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + REACH)[:-1]])
    words = texts.column(0).flatten().dictionary_encode()
    codes = words.indices.to_numpy(zero_copy_only=False)
    positions = np.arange(len(codes)) + np.repeat(np.arange(len(lengths)) * REACH, lengths)
    order = np.argsort(codes, kind="stable")
    gaps = np.diff(positions[order], prepend=0)
    ends = np.cumsum(np.bincount(codes, minlength=len(words.dictionary)))
    # Each list starts with a position, not with the distance to the list before.
    firsts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    gaps[firsts] = positions[order][firsts]
    offsets = np.concatenate([[0], ends, [len(codes) + len(starts)]]).astype(np.int32)
    values = np.concatenate([gaps, np.diff(starts, prepend=0)]).astype(np.int32)
    count = len(words.dictionary)
    files = texts.column(1).dictionary_encode("encode")
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(count + 1, block)),
            pa.concat_arrays([words.dictionary.cast(pa.string()), pa.nulls(1, pa.string())]),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
            pa.array([None] * count + [files.dictionary.to_pylist()], pa.list_(pa.string())),
            pa.array([None] * count + [files.indices.to_numpy(zero_copy_only=False)], pa.list_(pa.int32())),
        ],
        names=["block", "word", "gaps", "files", "owners"],
    )


class PhraseTree(NamedTuple):
    """The words of many phrases as a tree.

    Per depth: the sorted keys of its nodes (parent's rank times 2**32 plus word number),
    and the number of the phrase that ends at each node, or -1."""

    nodes: list[np.ndarray]
    phrases: list[np.ndarray]

    @classmethod
    def of(cls, words: np.ndarray, lengths: np.ndarray) -> PhraseTree:
        """From the phrases' word numbers, one after the other, and their lengths."""
        firsts = np.cumsum(lengths) - lengths
        at, node = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
        nodes, phrases = [], []
        for depth in range(int(lengths.max(initial=0))):
            longer = lengths[at] > depth
            at, node = at[longer], node[longer]
            keys, node = np.unique((node << 32) | words[firsts[at] + depth], return_inverse=True)
            ending = np.full(len(keys), -1, np.int64)
            ending[node[lengths[at] == depth + 1]] = at[lengths[at] == depth + 1]
            nodes.append(keys)
            phrases.append(ending)
        return cls(nodes, phrases)

    def matches(self, positions: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases near each other's words, given where in a block which words stand.

        Returns phrase number, position of its last word, and whether the words stand
        directly one after the other."""
        standing = np.full(int(positions.max(initial=0)) + REACH + 1, -1, np.int64)
        standing[positions] = words
        node, place, direct = np.zeros(len(positions), np.int64), positions, np.ones(len(positions), bool)
        found = []
        for depth, (keys, phrases) in enumerate(zip(self.nodes, self.phrases)):
            if depth:
                steps = np.arange(1, REACH + 1)
                direct = (direct[:, None] & (steps == 1)).ravel()
                place = (place[:, None] + steps).ravel()
                node = np.repeat(node, REACH)
            key = (node << 32) | standing[place]
            rank = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            fits = (standing[place] >= 0) & (keys[rank] == key)
            # Of ways to the same node and place, a direct one counts.
            ways = np.unique((rank[fits] * len(standing) + place[fits]) * 2 + ~direct[fits])
            ways = ways[np.diff(ways >> 1, prepend=-1) > 0]
            direct, (node, place) = ways & 1 == 0, np.divmod(ways >> 1, len(standing))
            ends = phrases[node] >= 0
            found.append((phrases[node[ends]], place[ends], direct[ends]))
        return tuple(np.concatenate(parts) for parts in zip(*found))


def _count_matches(tree: PhraseTree, block: pa.Table) -> pa.Table:
    """Matching texts of one block by phrase and file."""
    texts = block.filter(block["files"].is_valid())
    lists = block.filter(block["files"].is_null()).combine_chunks()
    lengths = lists["gaps"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    gaps = lists["gaps"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    sums = np.cumsum(gaps, dtype=np.int64)
    firsts = np.cumsum(lengths) - lengths
    positions = sums - np.repeat(sums[firsts] - gaps[firsts], lengths)
    phrase, place, direct = tree.matches(positions, np.repeat(lists["number"].to_numpy(), lengths))
    starts = np.cumsum(texts["gaps"].combine_chunks().flatten().to_numpy(zero_copy_only=False), dtype=np.int64)
    text = np.searchsorted(starts, place, "right") - 1
    matched = np.unique((phrase * len(starts) + text) * 2 + ~direct)
    matched = matched[np.diff(matched >> 1, prepend=-1) > 0]
    phrase, text = np.divmod(matched >> 1, len(starts))
    files, owners = (texts[c].combine_chunks().flatten() for c in ("files", "owners"))
    rows = pa.table({"phrase": phrase, "path": files.take(owners.take(pa.array(text))), "lines": (matched & 1 == 0).astype(np.int64)})
    return rows.group_by(["phrase", "path"]).aggregate([("lines", "sum"), ("lines", "count")]).rename_columns(
        ["phrase", "path", "lines", "near_lines"]
    )


def search_phrases(spark: SparkSession, folder: str, phrases: DataFrame, tokens: str = "tokens") -> DataFrame:
    """How often each distinct token list of ``phrases`` occurs in the index in ``folder``.

    Returns ``tokens``; ``lines``, the texts that hold them directly one after another;
    ``files``, the files of those texts; and ``near_lines``, the texts that hold them in
    order, each 1 to ``REACH`` places after the one before.  Phrases are searched for in
    passes of about ``PHRASES``; empty and null ones are left out."""
    ship_library(spark)
    wanted = phrases.select(F.col(tokens).alias("tokens")).where(F.size("tokens") > 0).distinct()
    passes = -(-wanted.count() // PHRASES)
    found = None
    for turn in range(passes):
        some = wanted.where(F.pmod(F.xxhash64("tokens"), F.lit(passes)) == turn)
        counts = _search_some(spark, folder, some.toArrow()["tokens"].combine_chunks())
        found = counts if found is None else found.unionAll(counts)
    return found if found is not None else spark.createDataFrame([], "tokens array<string>, lines long, files long, near_lines long")


def _search_some(spark: SparkSession, folder: str, phrases: pa.ListArray) -> DataFrame:
    words = phrases.flatten().dictionary_encode()
    tree = spark.sparkContext.broadcast(
        PhraseTree.of(words.indices.to_numpy(zero_copy_only=False).astype(np.int64), phrases.value_lengths().to_numpy(zero_copy_only=False))
    )
    numbers = spark.createDataFrame(pa.table({"word": words.dictionary, "number": np.arange(len(words.dictionary))}))
    listed = spark.createDataFrame(pa.table({"phrase": np.arange(len(phrases)), "tokens": phrases}))
    lists = spark.read.schema(_INDEX).parquet(f"{folder}/words").join(F.broadcast(numbers), "word")
    texts = spark.read.schema(_INDEX).parquet(f"{folder}/texts").withColumn("number", F.lit(None).cast("long"))
    columns = ["block", "gaps", "files", "owners", "number"]
    counts = (
        lists.select(columns).unionAll(texts.select(columns)).groupBy("block")
        .applyInArrow(lambda block: _count_matches(tree.value, block), "phrase long, path string, lines long, near_lines long")
        .groupBy("phrase", "path").agg(F.sum("lines").alias("lines"), F.sum("near_lines").alias("near_lines"))
        .groupBy("phrase").agg(F.sum("lines").alias("lines"), F.count_if(F.col("lines") > 0).alias("files"), F.sum("near_lines").alias("near_lines"))
    )
    none = F.lit(0).cast("long")
    return listed.join(counts, "phrase", "left").select("tokens", *[F.coalesce(c, none).alias(c) for c in ("lines", "files", "near_lines")])

