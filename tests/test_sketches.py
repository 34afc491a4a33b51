import random

from pyspark.sql import functions as F

from keytally.operators.sketches import count_quantiles, distinct_estimate, heavy_hitters


def test_distinct_estimate_within_bound(spark):
    rng = random.Random(7)
    words = [f"w{rng.randrange(60000)}" for _ in range(150000)]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    exact = len(set(words))
    for parts in (1, 7):
        est = distinct_estimate(df.repartition(parts), "word", lg_k=14).first().words
        assert abs(est - exact) <= 0.03 * exact


def test_heavy_hitters_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"h{i}" for i in range(5) for _ in range(400)] + [f"t{rng.randrange(5000)}" for _ in range(20000)]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    counts = df.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    got = {r.word: r.cnt for r in heavy_hitters(counts, 0.001).collect()}
    n = len(words)
    exact = {}
    for w in words:
        exact[w] = exact.get(w, 0) + 1
    assert set(got) == {w for w, c in exact.items() if c >= 0.001 * n}
    assert all(got[w] == exact[w] for w in got)


def test_quantile_ranks(spark):
    values = [1] * 500 + list(range(2, 400)) + [10000] * 3
    df = spark.createDataFrame([(v,) for v in values], "cnt long")
    rows = count_quantiles(df.repartition(4), [0.5, 0.9, 0.99, 0.999]).collect()
    ordered = sorted(values)
    n = len(values)
    assert [r.q for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        lo = sum(1 for v in ordered if v < r.cnt)
        hi = sum(1 for v in ordered if v <= r.cnt)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_heavy_hitter_threshold_is_exact(spark):
    # 1000 tokens; "edge" makes up exactly 0.1% of them.
    rows = [("edge", 1)] + [("bulk", 999)]
    counts = spark.createDataFrame(rows, "word string, cnt long")
    assert {r.word for r in heavy_hitters(counts, 0.001).collect()} == {"edge", "bulk"}


def test_top_k_against_brute_force(spark):
    from keytally.operators.topk import top_k

    rng = random.Random(11)
    rows = [("hot", f"w{rng.randrange(300)}") for _ in range(20000)] + [("cold", f"w{rng.randrange(5)}") for _ in range(30)]
    df = spark.createDataFrame(rows, "g string, w string").groupBy("g", "w").agg(F.count(F.lit(1)).alias("c"))
    got = sorted((r.g, r.rank, r.w, r.c) for r in top_k(df.repartition(7), ["g"], [F.col("c").desc(), F.col("w")], 3).collect())
    exact = {}
    for g, w in rows:
        exact[(g, w)] = exact.get((g, w), 0) + 1
    expected = []
    for g in ("hot", "cold"):
        best = sorted(((-c, w) for (gg, w), c in exact.items() if gg == g))[:3]
        expected += [(g, i + 1, w, -c) for i, (c, w) in enumerate(best)]
    assert got == sorted(expected)
