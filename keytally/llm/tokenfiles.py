"""Token ids of a corpus as flat binary files that can be memory-mapped.

A token folder holds, per part, the ids of its documents one after the other as
unsigned little-endian integers, and the documents' end offsets and keys as 64-bit
integers.  Parts follow each other in key order; a small manifest lists them with
the number of ids before each (prefix sums of the parts' sizes).
"""

from __future__ import annotations

import os
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.llm.common import Remembered, map_batches, stored
from keytally.session import work_path


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if ids("a \n b") != ids("a") + ids("b"):
            raise ValueError("the tokenizer must drop white space between words")
        self.parts_punctuation = self._parts_punctuation()
        self.known = Remembered(224 << 20)

    def _parts_punctuation(self) -> bool:
        """Whether no token spans an ASCII letter and punctuation right after it."""
        cut = self.tokenizer.pre_tokenizer
        around = [(a, b) for a in ("b", "ab", "1b", "'b") for b in ("", "c", "cd", "s", "1", "-", "'s")]
        return cut is not None and all(
            any(start == len(a) for _, (start, _) in cut.pre_tokenize_str(a + mark + b)) for mark in string.punctuation for a, b in around
        )

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        spaced = pc.replace_substring(pa.array(texts, pa.string()), "\n", " ")
        if self.parts_punctuation:
            # Far fewer words differ without the marks that follow them.
            spaced = pc.replace_substring_regex(spaced, r"([A-Za-z])([!-/:-@\[-`{-~])", r"\1 \2")
        split = pc.split_pattern(spaced, " ")
        # Each different word is looked up once; Arrow puts the ids of all words in their places.
        words = split.flatten().dictionary_encode()
        different = words.dictionary.to_pylist()
        known = self.known
        new = [w for w in different if w not in known]
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                known.keep(word, np.array(found.ids, self.dtype).tobytes())
        packed = pa.array([known[w] for w in different], pa.binary()).take(words.indices)
        known.trim()
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, packed), b"").to_pylist()


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _open(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def read_flat(uri: str, dtype: str) -> np.ndarray:
    """A flat file as an array: memory-mapped if it is on this machine's file system."""
    system, path = _open(uri)
    if isinstance(system, pafs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype)
    with system.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype)


def write_tokens(
    docs: DataFrame, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text", folder: str | None = None
) -> DataFrame:
    """Writes the ids of all whole texts, each followed by ``end_id``, in ascending ``key`` order.

    ``folder`` must be reachable by every executor; a new one below the session's
    shared folder is the default.  Null and empty texts have the end id only, and
    texts that share a key (or have none: they come first) keep the order of their
    hashes.  Returns the manifest: ``part``, ``path`` (prefix of the part's files),
    ``dtype``, ``documents``, ``ids`` and ``start``, the ids in earlier parts.  A
    retried task writes under new names, and only listed files count."""
    folder = folder or work_path(docs.sparkSession, "tokens")
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        part = TaskContext.get().partitionId()
        name = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:12]}"
        end, total, ends, keys = np.array([end_id], encoder.dtype).tobytes(), 0, [], []
        system, path = _open(name)
        system.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with system.open_output_stream(f"{path}.ids", compression=None) as out:
            for batch in batches:
                rows = [row + end for row in encoder.encode([t or "" for t in batch.column(1).to_pylist()])]
                out.write(b"".join(rows))
                ends.append(total + np.cumsum([len(r) // encoder.dtype.itemsize for r in rows], dtype=np.int64))
                keys.append(batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False))
                total = int(ends[-1][-1])
        for suffix, values in (("ends", ends), ("keys", keys)):
            with system.open_output_stream(f"{path}.{suffix}", compression=None) as out:
                for chunk in values:
                    out.write(chunk.astype("<i8").tobytes())
        count = sum(map(len, ends))
        if count:
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "path": [name], "dtype": [encoder.dtype.str], "documents": [count], "ids": [total]}
            )

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text"))
    parts = stored(map_batches(ordered, write, "part long, path string, dtype string, documents long, ids long"), "manifest")
    # One row per part, so a single task can sum them.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return parts.withColumn("start", F.sum("ids").over(before) - F.col("ids"))


def read_tokens(manifest: DataFrame) -> DataFrame:
    """One row per document from token files: ``key`` (-1 if it had none), ``start``, the
    number of ids before it in the corpus, ``ids``, and ``crc32``, the checksum of these as
    little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = read_flat(row["path"] + ".ids", row["dtype"])
                ends, keys = (read_flat(f"{row['path']}.{x}", "<i8") for x in ("ends", "keys"))
                first = 0
                while first < len(ends):
                    base = int(ends[first - 1]) if first else 0
                    last = max(first + 1, int(np.searchsorted(ends, base + (1 << 21), "right")))
                    stop = ends[first:last]
                    offsets = np.concatenate([[0], stop - base]).astype(np.int32)
                    values = ids[base : int(stop[-1])].astype("<u4")
                    sums = [zlib.crc32(values[a:b]) for a, b in pairwise(offsets.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.array(keys[first:last])),
                            pa.array(row["start"] + base + offsets[:-1].astype(np.int64)),
                            pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int32))),
                            pa.array(sums, pa.int64()),
                        ],
                        names=["key", "start", "ids", "crc32"],
                    )
                    first = last

    files = manifest.repartition(max(1, manifest.count()))
    return map_batches(files, read, "key long, start long, ids array<int>, crc32 long")
