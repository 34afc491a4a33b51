"""The table-driven jobs against DuckDB SQL stating the same results, on the
smallest tables and on a copy full of nulls, repeated rows and repeated keys."""

import pytest

from keytally.operators.aggregate import count_by_key
from keytally.plans import catalog, files, frequency, marks, wordcount, wordstats
from tests.conftest import duck
from tests.util import bag


def test_null_age_fails(spark, small_dir):
    rows = spark.createDataFrame([(1,), (None,), (1,)], "age int")
    for read in ("collect", "count"):  # counting reads no column, yet must fail too
        with pytest.raises(Exception, match="null key"):
            getattr(count_by_key(rows, "age", nulls="error"), read)()


def test_averages_and_weights(spark, odd_dir):
    rounded = lambda rows: bag([tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows])
    for job, sql in (
        (frequency.department_mark_averages, frequency.DEPARTMENT_MARK_AVERAGES_SQL),
        (wordstats.tf_idf_per_file, wordstats.TF_IDF_PER_FILE_SQL),
        (frequency.count_by_int_key, frequency.PAST_STUDENT_AGES_SQL),
        (marks.course_pairs, marks.COURSE_PAIRS_SQL),
    ):
        assert rounded(job(spark, odd_dir).collect()) == rounded(duck(odd_dir, sql)), job.__name__


def test_estimates_against_exact(spark, odd_dir):
    exact_words = duck(odd_dir, f"SELECT count(DISTINCT word) FROM ({wordcount.SPACE_WORD_COUNT_SQL})")[0][0]
    est = wordstats.approx_distinct_words(spark, odd_dir).first().words
    assert abs(est - exact_words) <= 0.03 * exact_words
    exact_files = dict(duck(odd_dir, f"SELECT path, count(DISTINCT word) FROM ({wordcount.SPACE_WORD_COUNT_PER_FILE_SQL}) GROUP BY path"))
    per_file = {r.path: r.words for r in wordstats.approx_distinct_words_per_file(spark, odd_dir).collect()}
    assert per_file.keys() == exact_files.keys()
    close = sum(abs(per_file[p] - exact_files[p]) <= 0.05 * exact_files[p] for p in exact_files)
    assert close >= 0.95 * len(exact_files)
    counts = dict(duck(odd_dir, wordcount.SPACE_WORD_COUNT_SQL))
    n = sum(counts.values())
    hitters = {r.word: r.cnt for r in wordstats.approx_heavy_hitter_words(spark, odd_dir).collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * n} <= set(hitters)
    assert all(counts[w] >= 0.0005 * n and counts[w] <= c <= counts[w] + 0.0005 * n for w, c in hitters.items())
    ordered = sorted(counts.values())
    for r in wordstats.approx_word_count_quantiles(spark, odd_dir).collect():
        lo = sum(1 for v in ordered if v < r.cnt)
        hi = sum(1 for v in ordered if v <= r.cnt)
        assert lo - 0.01 * len(ordered) <= r.q * len(ordered) <= hi + 0.01 * len(ordered)
