"""Token alignment against both tokenizer libraries and a plain set of shared offsets."""

import collections
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from keytally.llm import reports
from keytally.llm.alignment import ALIGNED, align_tokens, link_counts, meeting_tokens, score_links

ODD = [None, "", " ", "  two  spaces ", "a▁mark", "😀 é ½ 梦", "<|endoftext|> </s> <0x41>", "\0\x1f\x85", "tab\tline\r\n\n", "x" * 3000, "the cat. " * 400]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_meeting_tokens():
    rng = random.Random(2)
    for _ in range(2000):
        size = rng.randint(1, 60)
        sides = [sorted({*rng.sample(range(1, size + 1), rng.randint(0, size)), size}) for _ in range(2)]
        ours, theirs = meeting_tokens(*map(np.array, sides))
        shared = sorted(set(sides[0]) & set(sides[1]))
        assert ours.tolist() == [sides[0].index(x) for x in shared]
        assert theirs.tolist() == [sides[1].index(x) for x in shared]


def expected(texts):
    """Groups, links and link scores by text, from the libraries' tokens and a dictionary of offsets."""
    import sentencepiece
    from tokenizers import Tokenizer

    left = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    found, counts = [], collections.Counter()
    for text in texts:
        a = left.encode(" " + text, add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        spelled = (
            [bytes(letter[c] for c in left.id_to_token(i)) for i in a],
            [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode() for i in b],
        )
        if any(b"".join(side) != (" " + text).encode() for side in spelled) if text else True:
            found.append(("", []))
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in spelled]
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            x, y = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
            links.append((a[x - 1], b[y - 1]))
            i, j = x, y
        counts.update(links)
        found.append((";".join(groups), links))
    top = collections.defaultdict(int)
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    return [(g, len(ls), sum(counts[x] == top[x[1]] for x in ls), sum(counts[x] for x in ls)) for g, ls in found]


def test_texts_equal_the_libraries(spark):
    rng = random.Random(6)
    parts = ["a", "the", "ing", " ", "  ", "\n", "é", "梦", "\0", "😀", "12", "==", "\t", "'s", "'ll", "　", "\r\n", "½", "́", "\x85"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(400)]
    # One column already has the name of an added one.
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("links", F.lit("x")).repartition(4)
    files = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    columns = ALIGNED | {"links": ("array<long>", lambda a: a.links()), "groups": ("string", lambda a: a.groups())}
    aligned = align_tokens(frame, *files, columns=columns).persist()
    scored = score_links(aligned, link_counts(aligned)).select("doc_id", "groups", F.size("left_cuts"), "n_best", "count_sum")
    assert [tuple(r)[1:] for r in scored.orderBy("doc_id").collect()] == expected([t or "" for t in texts])
    nothing = align_tokens(frame.limit(0), *files, columns=columns)
    assert score_links(nothing, link_counts(nothing)).count() == 0


def test_documents_store_each_link_once(spark, tmp_path):
    texts = [*ODD, "the cat sat on the mat. " * 2000, "the dog. " * 3]
    pq.write_table(pa.table({"doc_id": range(len(texts)), "text": texts}), tmp_path / "documents.parquet")
    found = reports.aligned_tokens(spark, str(tmp_path))
    want = expected([t or "" for t in texts])
    rows = found.select("doc_id", "n_groups", "n_links", "n_best", "count_sum").orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(i, n, n, best, total) for i, (_, n, best, total) in enumerate(want)]
    # What the second pass reads must not grow with how often a text repeats its words.
    stored = spark.read.parquet(*found.inputFiles()).where(f"doc_id = {len(ODD)}").select("links", "times").first()
    assert len(stored.links) == len(set(stored.links)) < 20
    assert sum(stored.times) == want[len(ODD)][1] > 10000
