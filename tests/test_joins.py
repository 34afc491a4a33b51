"""Joins by time, phrase search, spellings and layouts against plain versions over made-up rows."""

import collections
import glob
import itertools
import math
import os
import random
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from keytally.operators import phrases, spelling
from keytally.operators.asof import join_valid
from keytally.operators.overlap import overlapping_pairs
from keytally.operators.spelling import spelling_groups
from keytally.session import fresh_database
from keytally.sources.layout import save_clustered
from keytally.sources.tables import read_table, table_location
from tests.util import bag

START = datetime(2026, 1, 5, tzinfo=timezone.utc)


def test_valid_records_of_a_hot_key(spark):
    """One key has most rows and records, so it runs over many partitions; some hold no record."""
    rng = random.Random(3)
    when = lambda: START + timedelta(seconds=rng.randint(0, 5000))
    keys = [1] * 8 + [2, 3, None]
    rows = [(i, rng.choice(keys), None if rng.random() < 0.05 else when()) for i in range(1500)] * 2
    records = [(rng.choice(keys), when() if rng.random() < 0.3 else START + timedelta(seconds=900), rng.choice([None, 1, 2]), i) for i in range(60)]
    left = spark.createDataFrame(rows, "row long, valid long, time timestamp").repartition(6)
    right = spark.createDataFrame(records, "key long, since timestamp, rank int, number int")
    wide = spark.newSession()
    wide.conf.set("spark.sql.shuffle.partitions", "40")
    wide.conf.set("spark.sql.adaptive.enabled", "false")
    left.write.parquet(folder := f"{spark.sparkContext.getCheckpointDir()}/left-{rng.random()}")
    right.write.parquet(f"{folder}-right")
    found = join_valid(
        wide.read.parquet(folder), wide.read.parquet(f"{folder}-right"), "valid", F.col("time"), "key", "since", ties=["rank", "number"]
    )

    def valid(key, time):
        before = [(s, r is not None, r or 0, n) for k, s, r, n in records if key is not None and time is not None and k == key and s < time]
        return max(before)[3] if before else None

    # The rows' own column "valid" comes first, then the record.
    assert bag([(r[0], r[3].number if r[3] else None) for r in found.collect()]) == bag([(i, valid(k, t)) for i, k, t in rows])


def test_overlaps_equal_all_pairs(spark):
    rng = random.Random(5)
    spans = [("always", START - timedelta(days=9000), START + timedelta(days=9000)), ("gone", None, None)]
    for i in range(150):
        start = START + timedelta(minutes=rng.randint(0, 3000))
        spans.append((f"s{i}", start, start + timedelta(microseconds=rng.choice([0, 1, 10**6, 10**9, 10**11]))))
    frame = spark.createDataFrame(spans, "name string, start timestamp, end timestamp")
    expected = [
        (*sorted((a, b)), max(s, t), min(e, f)) for (a, s, e), (b, t, f) in itertools.combinations([x for x in spans if x[1]], 2) if s <= f and t <= e
    ]
    assert bag(overlapping_pairs(frame, "name", "start", "end").collect()) == bag(expected)


def test_long_spans_have_few_index_entries(spark):
    from keytally.operators.overlap import _cover

    spans = spark.createDataFrame([(0, 10**6), (5 * 10**7, 10**15), (-(10**14) - 7, 3 * 10**14 + 12345)], "s long, e long")
    for row in spans.select("s", "e", _cover(F.col("s"), F.col("e")).alias("cells")).collect():
        assert len(row.cells) <= 2 * 24 + 2
        covered = sorted((c.cell << c.level, (c.cell + 1) << c.level) for c in row.cells)
        assert covered[0][0] <= row.s and covered[-1][1] > row.e
        assert all(a[1] == b[0] for a, b in zip(covered, covered[1:]))


def test_phrases_of_any_length(spark, tmp, monkeypatch):
    """Several passes and blocks; phrases with empty and unknown words; repeated and null texts."""
    monkeypatch.setattr(phrases, "PHRASES", 7)
    rng = random.Random(8)
    texts = [(f"f{i % 9}", None if i == 5 else rng.choices(["a", "b", "c", "", "d" * 40], k=rng.randint(0, 12))) for i in range(300)] * 2
    wanted = [rng.choices(["a", "b", "c", ""], k=rng.randint(1, 4)) for _ in range(30)] + [["a", "unknown"], [], None]
    phrases.build_index(spark.createDataFrame(texts, "path string, tokens array<string>").repartition(3), f"{tmp}/index")
    frame = spark.createDataFrame([(w,) for w in wanted], "tokens array<string>")
    found = {tuple(r.tokens): tuple(r)[1:] for r in phrases.search_phrases(spark, f"{tmp}/index", frame).collect()}

    def near(words, tokens, reach):
        ends = {i for i, t in enumerate(tokens) if t == words[0]}
        for word in words[1:]:
            ends = {i + d for i in ends for d in range(1, reach + 1) if i + d < len(tokens) and tokens[i + d] == word}
        return bool(ends)

    expected = {}
    for words in {tuple(w) for w in wanted if w}:
        exact = [path for path, tokens in texts if near(words, tokens or [], 1)]
        expected[words] = (len(exact), len(set(exact)), sum(near(words, tokens or [], 5) for _, tokens in texts))
    assert found == expected


def test_index_rows_of_texts_are_spread_over_files(spark, tmp):
    texts = spark.range(400).selectExpr("concat('/made-up/', id) AS path", "array('a', string(id)) AS tokens")
    phrases.build_index(texts.repartition(4), f"{tmp}/index")
    files = [pq.read_table(f, partitioning=None) for f in glob.glob(f"{tmp}/index/**/*.parquet", recursive=True)]
    held = [sum(map(len, filter(None, t["files"].to_pylist()))) for t in files]
    assert sum(held) == 400 and max(held) < 200


def close(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spellings_of_odd_words(spark):
    words = ["", "a", "b", "aa", "aab", "aaab", "ab", "ba", "é", "é", "😀", "😀a", "a" * 3000, "a" * 2999 + "b", "a" * 3001]
    counts = {w: 1 + i % 4 for i, w in enumerate(words)}

    expected = []
    for w in words:
        near = [x for x in words if close(w, x)]
        expected.append((w, counts[w], len(near), min([w, *near], key=lambda x: (-counts[x], x.encode()))))
    frame = spark.createDataFrame(list(counts.items()), "word string, cnt long")
    assert bag(spelling_groups(frame).collect()) == bag(expected)


def test_spellings_of_words_around_the_length_that_is_filtered(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abc", k=rng.randint(spelling.LONG - 2, spelling.LONG + 4))) for _ in range(60)}
    for w in sorted(words):
        at = rng.randint(0, len(w))
        words |= {w[:at] + "b" + w[at:], w[:at] + w[at + 1 :], w[:at] + "c" + w[at + 1 :]}
    frame = spark.createDataFrame([(w, 1) for w in sorted(words)], "word string, cnt long")
    found = {r.word: (r.neighbours, r.spelling) for r in spelling_groups(frame).collect()}
    near = {w: [x for x in words if close(w, x)] for w in words}
    assert found == {w: (len(near[w]), min([w, *near[w]])) for w in words}


def test_long_words_that_share_no_half_are_not_indexed(spark):
    words = ["a-word-of-its-own", "another-word", "same-beginning-x", "same-beginning-yz", "short"]
    frame = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "id long, word string")
    assert {r.word for r in spelling._may_meet(frame).collect()} == set(words) - {"a-word-of-its-own"}


def plain_phrases(rows):
    rows = [[t for t in tokens or [] if t] for tokens in rows]
    while True:
        pairs = collections.Counter(p for r in rows for p in zip(r, r[1:]))
        n, first, second = sum(pairs.values()), collections.Counter(), collections.Counter()
        for (a, b), k in pairs.items():
            first[a] += k
            second[b] += k
        joined = set()
        for (a, b), k in pairs.items():
            r, c = first[a], second[b]
            cells = [(k, r, c), (r - k, r, n - c), (c - k, n - r, c), (n - r - c + k, n - r, n - c)]
            if k >= 5 and k * n > r * c and 2 * sum(o * math.log(o * n / (x * y)) for o, x, y in cells if o) >= 10.83:
                joined.add((a, b))
        if not joined:
            return collections.Counter(u for r in rows for u in r if " " in u)
        for r in rows:
            made = []
            while r:
                size = 2 if tuple(r[:2]) in joined else 1
                made.append(" ".join(r[:size]))
                del r[:size]
            r[:] = made


def test_filters_on_either_column_skip_files(spark, small_dir):
    marks = spark.read.parquet(os.path.join(os.path.dirname(small_dir), "sf0.01", "course_marks.parquet"))
    db = fresh_database(spark)
    save_clustered(marks, db, "marks", by=["student_id", "course"], files=64, spread=["mark_id"])
    stored = read_table(spark, db, "marks")
    assert bag(stored.collect()) == bag(marks.collect())
    ranges = []
    for path in glob.glob(table_location(spark, db, "marks").removeprefix("file:") + "/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        ranges.append({c.path_in_schema: c.statistics for c in (meta.row_group(0).column(i) for i in range(meta.num_columns))} | {"rows": meta.num_rows})
    assert len(ranges) >= 60 and max(r["rows"] for r in ranges) <= 3 * marks.count() / len(ranges)
    for column in ("student_id", "course"):
        values = [r[0] for r in marks.select(column).distinct().collect() if r[0] is not None]
        read = sum(r[column].has_min_max and r[column].min <= v <= r[column].max for v in values for r in ranges)
        assert read / len(values) <= len(ranges) / 3
        plan = stored.where(F.col(column) == values[0])._jdf.queryExecution().executedPlan().toString()
        assert f"EqualTo({column}" in plan.split("PushedFilters")[1]
