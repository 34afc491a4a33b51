"""SentencePiece encoding and decoding of whole texts, exactly as the library's BPE models do.

The ids of a text follow from a table over its prefixes: every prefix has one
last token.  An automaton lists the pieces that end at each position; the one
that is *compatible* with the last token before it (merging the two pieces' text
gives back just these two) is the last token there.  Reading the table from the
end recovers the ids, in time linear in the text whatever its merges.

Pieces never run across the start of a run of spaces or a line break, so the table
is built per stretch of text between those and remembered for repeated stretches.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import pairwise
from math import inf
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keytally.llm.common import Remembered, add_columns

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


class PieceModel:
    """The pieces of a BPE model file and the prefix-table encoder over them."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as proto

        m = proto.ModelProto()
        m.ParseFromString(model)
        norm = m.normalizer_spec
        kinds = {p.type for p in m.pieces}
        if (
            m.trainer_spec.model_type != 2
            or norm.precompiled_charsmap
            or norm.remove_extra_whitespaces
            or not norm.escape_whitespaces
            or not norm.add_dummy_prefix
            or m.trainer_spec.treat_whitespace_as_suffix
            or kinds & {USER_DEFINED, UNUSED}
            or BYTE not in kinds
        ):
            raise ValueError("the model must be BPE with byte fallback, a dummy prefix and no text normalization")
        self.end = next(i for i, p in enumerate(m.pieces) if p.piece == "</s>")
        self.bytes = [i for i, p in enumerate(m.pieces) if p.type == BYTE]
        # Pieces are kept with plain spaces, as texts have them.
        plain = {p.piece.replace(SPACE, " "): (i, -p.score) for i, p in enumerate(m.pieces) if p.type == NORMAL}
        self.order = {piece: order for piece, (_, order) in plain.items()}
        self.packed = {piece: pack("<i", i) for piece, (i, _) in plain.items()}
        self.out = [
            p.piece.replace(SPACE, " ").encode() if p.type == NORMAL
            else bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
            else " ⁇ ".encode() if p.type == UNKNOWN
            else b""
            for p in m.pieces
        ]
        self.decimal = [str(i) for i in range(len(m.pieces))]
        self.automaton = ahocorasick.Automaton()
        for piece in plain:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        across = any(re.search("[^ ] |.\n|\n.", piece, re.S) for piece in plain)
        self.split = not across
        self.stretches = re.compile("(?s).+" if across else " *[^ \n]+| +|\n")
        self.compatible = Remembered()  # by both tokens, joined by a zero character
        self.known = Remembered(96 << 20)  # packed ids by word, see word_ids

    def merge(self, text: str) -> list[str]:
        """Plain BPE: join the best-scored neighbouring pair, the leftmost on ties, until none is a piece."""
        parts, order = list(text), self.order
        while len(parts) > 1:
            scores = [order.get(a + b, inf) for a, b in pairwise(parts)]
            best = min(scores)
            if best == inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether BPE leaves the two tokens as they are when one follows the other."""
        fits = self.merge(left + right) == [left, right]
        self.compatible.trim()
        self.compatible.keep(f"{left}\0{right}", fits)
        return fits

    def tokens(self, text: str) -> list[str]:
        """The pieces of ``text``; a character that no piece holds stands for itself."""
        last: list[str | None] = [None] * len(text)  # by the position of a prefix's last character
        fits = self.compatible.get
        for end, piece in self.automaton.iter(text):
            if last[end] is None:
                before = end - len(piece)
                if before < 0:
                    last[end] = piece
                else:
                    left = last[before] or text[before]
                    ok = fits(f"{left}\0{piece}")
                    if ok or (ok is None and self.fits(left, piece)):
                        last[end] = piece
        found, at = [], len(text) - 1
        while at >= 0:
            piece = last[at] or text[at]
            found.append(piece)
            at -= len(piece)
        found.reverse()
        return found

    def stretch_ids(self, text: str) -> bytes:
        """The packed ids of one stretch."""
        pieces, packed = self.tokens(text), self.packed
        try:
            return b"".join([packed[p] for p in pieces])
        except KeyError:
            return b"".join([packed.get(p) or b"".join([pack("<i", self.bytes[b]) for b in p.encode()]) for p in pieces])

    def word_ids(self, word: str) -> bytes:
        """The packed ids of a space and ``word``, or of ``word`` alone if it opens with a
        line break; remembered unless very long."""
        ids = self.stretch_ids(word if word[:1] == "\n" else " " + word)
        if len(word) <= 64:
            self.known.trim()
            self.known.keep(word, ids)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as packed 32-bit integers, without an end id."""
        if not text:
            return b""
        known, make, text = self.known.get, self.word_ids, text.replace(SPACE, " ")
        if self.split and text[0] != " " and "  " not in (lines := text.replace("\n", " \n")):
            return b"".join([known(w) or make(w) for w in lines.split(" ")])
        return b"".join(
            [(known(s[1:]) or make(s[1:])) if s[0] == " " and s[1:2] != "\n" else self.stretch_ids(s)
             for s in self.stretches.findall(" " + text)]
        )

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: pieces joined, the dummy prefix removed."""
        out = self.out
        return b"".join([out[i] for i in ids]).removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """The model of a worker, built once for all its tasks."""
    return PieceModel(model)


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def _id_lists(rows: list[bytes]) -> pa.Array:
    """Packed ids as one list per row."""
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) // 4 for r in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def encode_pieces(df: DataFrame, model_file: str, text: str = "text", ids: str = "ids", end: bool = True) -> DataFrame:
    """Adds ``ids``: the ids of each whole ``text``, with the end id unless ``end`` is false.

    Null and empty texts have no ids but the end id.  A column already named like
    ``ids`` is replaced; all others stay, repeated rows included."""
    model, at = _read(model_file), df.columns.index(text)

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        m = piece_model(model)
        tail = np.int32(m.end).tobytes() if end else b""
        return [_id_lists([m.encode(t or "") + tail for t in batch.column(at).to_pylist()])]

    return add_columns(df, make, f"`{ids}` array<int>")


def recode_pieces(df: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Replaces each whole ``text`` by ``ids``, with the end id, and what these stand for:
    ``decoded``, the text they decode to, and ``id_text``, the ids in decimal, joined by spaces.

    The same as ``encode_pieces`` followed by ``decode_pieces``, in one pass over the rows, so
    that a task needs one Python worker and one copy of the model."""
    model, at = _read(model_file), df.columns.index(text)

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        m = piece_model(model)
        tail = np.int32(m.end).tobytes()
        packed, decoded, decimal = [], [], []
        for value in batch.column(at):
            packed.append(m.encode(value.as_py() or "") + tail)
            ids = np.frombuffer(packed[-1], np.int32).tolist()
            decoded.append(m.decode(ids))
            decimal.append(" ".join([m.decimal[i] for i in ids]))
        return [_id_lists(packed), pa.array(decoded, pa.string()), pa.array(decimal, pa.string())]

    added = "ids array<int>, decoded string, id_text string"
    return add_columns(df, make, added, without=[text])


def decode_pieces(
    df: DataFrame, model_file: str, ids: str = "ids", text: str = "decoded", id_text: str | None = None
) -> DataFrame:
    """Adds ``text``: what the ids stand for, empty for null or no ids.

    With ``id_text``, also adds a column of that name with the ids in decimal, joined
    by spaces.  A column already named like an added one is replaced."""
    model, at = _read(model_file), df.columns.index(ids)

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        m = piece_model(model)
        column = batch.column(at)
        values = column.flatten().to_numpy(zero_copy_only=False).tolist()
        ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
        rows = [values[a:b] for a, b in zip([0, *ends], ends)]
        added = [pa.array([m.decode(row) for row in rows], pa.string())]
        if id_text:
            added.append(pa.array([" ".join([m.decimal[i] for i in row]) for row in rows], pa.string()))
        return added

    return add_columns(df, make, f"`{text}` string" + (f", `{id_text}` string" if id_text else ""))
