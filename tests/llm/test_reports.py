"""Every column of the jobs over standard tables, against the named libraries or brute force."""

import hashlib
import os
import re
import zlib

import corpus_pipeline
import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from keytally.llm import reports

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such copy of the tables")
    return path


def rows_of(folder, table, *columns):
    return list(zip(*(pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))[c].to_pylist() for c in columns)))


def texts_of(folder):
    return [(i, text or "") for i, text in sorted(rows_of(folder, "documents", "doc_id", "text"))]


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def result(df):
    return sorted(tuple(r) for r in df.collect())


def groups(close):
    """The smallest index that each row of a link matrix reaches."""
    label = np.arange(len(close))
    while True:
        lower = np.where(close, label[None, :], len(close)).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def test_piece_digests(spark, folder):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=reports.tokenizer_file("piece_bpe_32k.model"))
    want = []
    for i, text in texts_of(folder):
        ids = library.encode(text, add_eos=True)
        want.append((i, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids))))
    assert result(reports.piece_digests(spark, folder)) == want


def test_fingerprint_groups(spark, folder):
    prints, ids = [], []
    for i, text in texts_of(folder):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
        ids.append(i)
    points = np.array(prints, np.uint64)
    label = groups(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2)
    want = [(i, f"{p:016x}", ids[g]) for i, p, g in zip(ids, prints, label)]
    found = reports.fingerprint_groups(spark, folder).select("doc_id", "fingerprint", "component_id")
    assert result(found) == want


def test_repeats_removed(spark, folder):
    seen, want = set(), []
    for i, text in texts_of(folder):
        body = text.encode()
        gone = bytearray(len(body))
        for at in range(len(body) - 99):
            window = body[at : at + 100]
            if window in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(window)
        spans = len(re.findall(b"\1+", gone))
        want.append((i, len(body), sum(gone), spans, sha(bytes(c for c, g in zip(body, gone) if not g))))
    assert result(reports.repeats_removed(spark, folder)) == want


def test_token_positions(spark, folder):
    from tokenizers import Tokenizer

    library, start, want = Tokenizer.from_file(reports.tokenizer_file("word_bpe_49k.json")), 0, []
    for i, text in texts_of(folder):
        ids = library.encode(text, add_special_tokens=False).ids + [2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert result(reports.token_positions(spark, folder)) == want


def vectors_of(folder):
    rows = [(i, v) for i, v in sorted(rows_of(folder, "embeddings", "vec_id", "embedding"))]
    good = [(i, v) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    return [i for i, _ in rows], [i for i, _ in good], np.array([v for _, v in good], float)


def test_best_products(spark, folder):
    _, ids, points = vectors_of(folder)
    whole, want = np.floor(points * 256).astype(int), []
    for q, query in enumerate(ids):
        if query % 50 == 0:
            best = sorted((-int(s), i) for s, i in zip(whole @ whole[q], ids) if i != query)[:5]
            want += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert result(reports.best_products(spark, folder)) == sorted(want)


def test_embedding_groups(spark, folder):
    every, ids, points = vectors_of(folder)
    length = np.linalg.norm(points, axis=1)
    ids, points = [i for i, n in zip(ids, length) if n], points[length > 0] / length[length > 0, None]
    close = points @ points.T >= 0.9
    label = dict(zip(ids, zip(close.sum(axis=1) - 1, (ids[g] for g in groups(close)))))
    want = [(i, *label.get(i, (0, i)), label.get(i, (0, i))[1] == i) for i in every]
    assert result(reports.embedding_groups(spark, folder).select("vec_id", "n_links", "component_id", "kept")) == want


def test_source_mix(spark, folder):
    docs = {i: (len(WORD.findall(text or "")), source) for i, text, source in rows_of(folder, "documents", "doc_id", "text", "source")}
    totals, taken, targets = {}, {}, {}
    for size, source in docs.values():
        totals[source] = totals.get(source, 0) + size
    found = result(reports.source_mix(spark, folder))
    assert [r[:3] for r in found] == [(i, size, totals[source]) for i, (size, source) in sorted(docs.items())]
    for i, size, _, target, words in found:
        assert 0 <= words <= 3 * size
        targets[docs[i][1]] = target
        taken[docs[i][1]] = taken.get(docs[i][1], 0) + words
    # Without a source at its limit, the targets are shares of all words by weight.
    weights = dict(zip(sorted(targets, key=lambda s: (s is None, s or "")), (5, 2, 1) * len(targets)))
    open_ = [s for s in targets if targets[s] < 3 * totals[s] - 1e-6]
    unit = (sum(totals.values()) - sum(3 * totals[s] for s in targets if s not in open_)) / sum(weights[s] for s in open_)
    assert all(abs(targets[s] - unit * weights[s]) < 1e-6 * targets[s] for s in open_)
    assert all(abs(taken[s] - targets[s]) <= 0.05 * targets[s] + 64 for s in targets)
    assert found == result(reports.source_mix(spark, folder))


def test_toxicity_scores(spark, folder):
    found = result(reports.toxicity_scores(spark, folder))
    assert [r[:2] for r in found] == [(i, zlib.crc32(str(i).encode()) % 3 == 1) for i, _ in texts_of(folder)]
    assert all(0 <= score <= 1 and predicted == (score >= 0.7) for _, _, score, predicted in found)


def test_secret_spans(spark, folder):
    assign = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    texts = dict(texts_of(folder))
    for i, *counts, digest, spans in result(reports.secret_spans(spark, folder)):
        text = texts[i]
        known = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        known += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        known += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert counts == [sum(k == kind for _, k, _ in known) for kind in range(3)]
        listed = [f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in sorted(known)]
        assert digest == sha(",".join(listed)) and set(listed) <= set(spans.split(",") if spans else [])


def test_page_texts(spark, folder):
    pages = sorted(rows_of(folder, "pages", "page_id", "url", "html"), key=lambda r: r[0])
    found = sorted(reports.page_texts(spark, folder).collect(), key=lambda r: r.page_id)
    assert [(r.page_id, r.url, r.n_chars) for r in found] == [(i, url, len(r.text)) for (i, url, _), r in zip(pages, found)]
    for r, (_, _, html) in zip(found, pages):
        # White space is made even, and no markup is left.
        assert r.text == "\n\n".join(" ".join(block.split()) for block in r.text.split("\n\n"))
        assert html or not r.text


def test_pipeline_stages(spark, folder):
    """Every stage keeps the documents' columns and works on what the one before it kept."""
    from keytally.llm.common import stored
    from keytally.plans.data import load

    docs = load(spark, folder, "documents")
    before = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, folder), "stage")
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert {r.doc_id for r in rows} <= set(before), name
        if name == "simhash near-dedup":
            prints = {r.doc_id: r.component_id for r in corpus_pipeline.simhash.near_copies(docs).collect()}
            assert sorted(r.doc_id for r in rows) == sorted(set(prints.values()))
        if name == "secret scans":
            assert len(rows) == len(before)
            assert not any(re.search("[0-9a-f]{24}", r.text or "") for r in rows)
        docs, before = kept, {r.doc_id: r for r in rows}
    name, encode = corpus_pipeline.STAGES[-1]
    coded = encode(spark, docs, folder).collect()
    assert sorted(r.doc_id for r in coded) == sorted(r.doc_id for r in docs.select("doc_id").collect())
    assert all(r.n_tokens == len(r.ids) > 0 for r in coded)
