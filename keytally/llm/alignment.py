"""Aligns the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes.  Offsets where a token of each ends cut
them into groups: mostly one token on either side, now and then a few.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from functools import lru_cache
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keytally.llm.common import add_columns
from keytally.llm.pieces import SPACE

#: How byte-level BPE vocabularies of this kind cut a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenPair:
    """A byte-level BPE tokenizer (left) and a SentencePiece model (right)."""

    def __init__(self, left_definition: str, right_model: bytes):
        import sentencepiece
        import tiktoken

        left = json.loads(left_definition)
        model, cut = left["model"], left["pre_tokenizer"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        vocabulary = model["vocab"]
        if (
            left["normalizer"]
            or cut["type"] != "ByteLevel"
            or cut["add_prefix_space"]
            or not cut.get("use_regex", True)
            or any(vocabulary[a + b] != 256 + rank for rank, (a, b) in enumerate(merges))
        ):
            raise ValueError("the left tokenizer must be byte-level BPE without normalization, its ids in merge order")
        letters = _byte_letters()
        # Special tokens are no entries here, so a text that spells one out holds ordinary text.
        special = {t["content"] for t in left["added_tokens"]}
        ranks = {bytes([letters[c] for c in entry]): i for entry, i in vocabulary.items() if entry not in special}
        self.left = tiktoken.Encoding("left", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.right = sentencepiece.SentencePieceProcessor(model_proto=right_model)
        self.left_sizes = np.zeros(max(ranks.values()) + 1, np.int32)
        for entry, i in ranks.items():
            self.left_sizes[i] = len(entry)
        # Byte pieces are written <0x41>; the others spell themselves, with a mark for each space.
        pieces = [self.right.id_to_piece(i).replace(SPACE, " ") for i in range(self.right.get_piece_size())]
        self.right_sizes = np.array([1 if self.right.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)], np.int32)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both sides for ``text`` with a space in front.

        The left tokens always spell that, and so do the right ones unless the text has
        the mark that the model writes for a space; then, and for empty texts, there are none."""
        if not text or SPACE in text:
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        left = np.array(self.left.encode_ordinary(" " + text), np.int32)
        return left, np.array(self.right.encode(text), np.int32)


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes, in order, for
    the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def meeting_tokens(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the tokens on either side that end together, given all end offsets.

    Offsets rise strictly and both sides end with the same one."""
    if not len(left):
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    ends_left, ends_right = np.zeros((2, left[-1] + 1), bool)
    ends_left[left] = ends_right[right] = True
    return np.flatnonzero(ends_right[left]).astype(np.int32), np.flatnonzero(ends_left[right]).astype(np.int32)


@lru_cache(maxsize=1)
def token_pair(left_definition: str, right_model: bytes) -> TokenPair:
    """The tokenizers of a worker, built once for all its tasks."""
    return TokenPair(left_definition, right_model)


class Alignment(NamedTuple):
    """The tokens of one text on either side, and the positions of those that end together.

    Group k holds the tokens after cut k-1 up to cut k on either side."""

    left_ids: np.ndarray
    right_ids: np.ndarray
    left_cuts: np.ndarray
    right_cuts: np.ndarray

    def links(self) -> np.ndarray:
        """The id pairs of tokens that end together: left id times 2**32 plus right id."""
        return (self.left_ids[self.left_cuts].astype(np.int64) << 32) | self.right_ids[self.right_cuts]

    def distinct_links(self) -> dict[str, np.ndarray]:
        """Each id pair of ``links`` once, and how many ``times`` the text has it."""
        return dict(zip(("links", "times"), np.unique(self.links(), return_counts=True)))

    def groups(self) -> str:
        """All groups in decimal, such as ``4,7|5;9|1,2``."""
        ours, theirs = self.left_cuts, self.right_cuts
        if not len(ours):
            return ""
        # A token stands after those of its own side and the groups of the other side that come before it.
        ours_in, theirs_in = np.diff(ours, prepend=-1), np.diff(theirs, prepend=-1)
        sizes = len(self.left_ids), len(self.right_ids)
        numbers, marks = np.empty(sum(sizes), np.int32), np.zeros(sum(sizes), np.int32)
        numbers[np.arange(sizes[0]) + np.repeat(theirs + 1 - theirs_in, ours_in)] = self.left_ids
        numbers[np.arange(sizes[1]) + np.repeat(ours + 1, theirs_in)] = self.right_ids
        marks[ours + theirs + 1 - theirs_in] = 1
        marks[ours + theirs + 1] = 2
        spelled = _numerals(1 << int(numbers.max()).bit_length())
        return "".join([spelled[i] for i in (numbers * 3 + marks).tolist()])[:-1]


@lru_cache(maxsize=2)
def _numerals(count: int) -> list[str]:
    """Each number below ``count`` in decimal with each of the three marks behind it."""
    return [f"{i}{mark}" for i in range(count) for mark in ",|;"]


#: Columns that ``align_tokens`` adds by default: the type of each, and its value for an alignment.
ALIGNED = {name: ("array<int>", attrgetter(name)) for name in Alignment._fields}


def align_tokens(
    df: DataFrame,
    left_file: str,
    right_file: str,
    text: str = "text",
    columns: Mapping[str, tuple[str, Callable[[Alignment], object]]] = ALIGNED,
    keep_text: bool = True,
) -> DataFrame:
    """Adds what the tokens of each whole text, with a space in front, have in common.

    ``left_file`` defines a byte-level BPE tokenizer, ``right_file`` is a SentencePiece
    model, which adds the space itself.  ``columns`` gives the type of each added column
    and the function that derives it from the text's ``Alignment``, so that only what is
    needed leaves the worker.  Texts that are null or empty, or that a side's tokens do
    not spell exactly, have no tokens.  Columns of ``df`` with an added name are replaced."""
    with open(left_file, encoding="utf-8") as f:
        definition = f.read()
    with open(right_file, "rb") as f:
        model = f.read()
    at = df.columns.index(text)
    ddl = ", ".join(f"`{name}` {kind}" for name, (kind, _) in columns.items())
    types = [f.type for f in to_arrow_schema(StructType.fromDDL(ddl))]

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        pair = token_pair(definition, model)
        found = [[] for _ in columns]
        for row in batch.column(at):
            left, right = pair.encode(row.as_py() or "")
            cuts = meeting_tokens(np.cumsum(pair.left_sizes[left]), np.cumsum(pair.right_sizes[right]))
            aligned = Alignment(left, right, *cuts)
            for values, (_, derive) in zip(found, columns.values()):
                values.append(derive(aligned))
        return [pa.array(values, kind) for values, kind in zip(found, types)]

    return add_columns(df, make, ddl, without=() if keep_text else (text,))


def link_counts(aligned: DataFrame, links: str = "links", times: str | None = None) -> DataFrame:
    """How often each id pair of the column ``links`` occurs in all texts: ``link``, ``count`` and ``best``,
    whether no other left token is linked to its right token more often.

    ``times`` names the column that says how often a text has each of its links, if those are
    listed once.  Texts repeat most of their links, so that takes a fraction of the memory.

    One side of a link spells the end of the other.  A token of n bytes has n endings,
    so there are at most as many pairs as both vocabularies have bytes: some hundred
    thousand, however large the corpus."""
    if times:
        found, number = aligned.select(F.posexplode(links).alias("_at", "link"), times), F.sum(F.col(times)[F.col("_at")])
    else:
        found, number = aligned.select(F.explode(links).alias("link")), F.count("*")
    counts = found.groupBy("link").agg(number.alias("count"))
    same_right = Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF))
    return counts.withColumn("best", F.col("count") == F.max("count").over(same_right))


def score_links(
    aligned: DataFrame, counts: DataFrame, links: str = "links", times: str | None = None, keep_links: bool = True
) -> DataFrame:
    """Adds ``n_best``, how many links of a text are the best of their right token, and
    ``count_sum``, the sum of all its links' counts.

    The counts go to every worker; ``link_counts`` says why they are few, and what ``times`` is.
    Without ``keep_links`` both columns stay behind on the worker."""
    found = counts.orderBy("link").toArrow()
    table = aligned.sparkSession.sparkContext.broadcast(
        tuple(found[c].to_numpy() for c in ("link", "count", "best"))
    )
    used = [links, times] if times else [links]
    at = [aligned.columns.index(c) for c in used]

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        known, count, best = table.value
        found, *repeats = [batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in at]
        place = np.searchsorted(known, found)
        ends = np.cumsum(batch.column(at[0]).value_lengths().to_numpy(zero_copy_only=False))
        sums = []
        for values in (best, count):
            here = values[place] * repeats[0] if repeats else values[place]
            running = np.concatenate([[0], np.cumsum(here, dtype=np.int64)])
            sums.append(pa.array(np.diff(running[ends], prepend=0)))
        return sums

    return add_columns(aligned, make, "n_best long, count_sum long", without=() if keep_links else used)
