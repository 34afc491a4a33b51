import datetime as dt
import glob
import gzip
import os
import time


from keytally.functions.text import SPACE, TAB
from keytally.operators.aggregate import word_counts
from keytally.streaming import counts as S
from keytally.streaming.totals import apply_batch, current_totals
from tests.util import bag

SCHEMA = "path string, line string, written_at timestamp"


def _lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_running_counts_survive_restart(spark, tmp):
    t0 = dt.datetime(2026, 1, 5, 10, 30)
    first = [("/f1", "a b a", t0), ("/f1", "", t0), ("/hot", "  ", None), ("/hot", "a\tb ", t0)]
    second = [("/f2", "b  c ", t0 + dt.timedelta(hours=1)), ("/hot", "a", t0 - dt.timedelta(days=2))]
    src, out, ck = f"{tmp}/src", f"{tmp}/out", f"{tmp}/ck"
    _lines(spark, first).write.parquet(src)
    schema = _lines(spark, first).schema
    S.run_until_caught_up(S.running_word_counts(S.parquet_arrivals(spark, src, schema), SPACE), out, ck)
    _lines(spark, second).write.mode("append").parquet(src)
    S.run_until_caught_up(S.running_word_counts(S.parquet_arrivals(spark, src, schema), SPACE), out, ck)
    # A third run with nothing new changes nothing.
    S.run_until_caught_up(S.running_word_counts(S.parquet_arrivals(spark, src, schema), SPACE), out, ck)
    got = S.read_published(spark, out, ["word"])
    expected = word_counts(_lines(spark, first + second), "line", SPACE)
    assert bag(got.collect()) == bag(expected.collect())


def test_hourly_counts_keep_late_lines(spark, tmp):
    t0 = dt.datetime(2026, 1, 5, 10, 30)
    rows = [("/f", "x y", t0), ("/f", "x", t0 + dt.timedelta(minutes=40)), ("/f", "x", t0 - dt.timedelta(days=3)),
            ("/f", "z", None)]
    src, out, ck = f"{tmp}/src", f"{tmp}/out", f"{tmp}/ck"
    df = _lines(spark, rows)
    df.write.parquet(src)
    S.run_until_caught_up(S.hourly_word_counts(S.parquet_arrivals(spark, src, df.schema)), out, ck)
    got = sorted((r.hour_start, r.word, r.cnt) for r in S.read_published(spark, out, ["hour_start", "word"]).collect())
    h = dt.datetime(2026, 1, 5, 10)
    assert got == sorted([(h, "x", 1), (h, "y", 1), (h + dt.timedelta(hours=1), "x", 1),
                          (h - dt.timedelta(days=3), "x", 1)])


def test_watermark_drops_lines_past_lateness(spark, tmp):
    t0 = dt.datetime(2026, 1, 5, 10, 30)
    src, out, ck = f"{tmp}/src", f"{tmp}/out", f"{tmp}/ck"
    early = _lines(spark, [("/f", "x", t0), ("/f", "x", t0 + dt.timedelta(hours=5))])
    schema = early.schema
    early.write.parquet(src)

    def build():
        return S.hourly_word_counts(S.parquet_arrivals(spark, src, schema), lateness="1 hour")

    S.run_until_caught_up(build(), out, ck, mode="append")
    # Far too late for its hour, then a line that moves the watermark on.
    _lines(spark, [("/f", "x", t0 + dt.timedelta(minutes=5)), ("/f", "w", t0 + dt.timedelta(hours=9))]).write.mode("append").parquet(src)
    S.run_until_caught_up(build(), out, ck, mode="append")
    got = {(r.hour_start, r.word): r.cnt for r in S.read_published(spark, out, ["hour_start", "word"]).collect()}
    assert got[(dt.datetime(2026, 1, 5, 10), "x")] == 1


def test_landing_text_stream_reads_each_file_once(spark, tmp):
    root = f"{tmp}/landing"
    os.makedirs(f"{root}/p000/d000/sub")
    with open(f"{root}/p000/d000/a.txt", "wb") as f:
        f.write(b"\xef\xbb\xbfa b\r\nb")
    with open(f"{root}/p000/d000/_tmp", "wb") as f:
        f.write(b"hidden")
    with open(f"{root}/p000/d000/sub/x.txt", "wb") as f:
        f.write(b"nested")
    out, ck = f"{tmp}/out", f"{tmp}/ck"
    S.run_until_caught_up(S.running_word_counts(S.text_arrivals(spark, f"{root}/*/*"), SPACE), out, ck)
    os.makedirs(f"{root}/p001/d000")
    # Made-up file with an invalid UTF-8 byte.
    with gzip.open(f"{root}/p001/d000/z.txt.gz", "wb") as g:
        g.write(b"b c\xff\n")
    S.run_until_caught_up(S.running_word_counts(S.text_arrivals(spark, f"{root}/*/*"), SPACE), out, ck)
    got = {r.word: r.cnt for r in S.read_published(spark, out, ["word"]).collect()}
    assert got == {"a": 1, "b": 3, "c�": 1}


def test_totals_apply_each_batch_once(spark, tmp):
    initial = spark.createDataFrame([("a", 2), ("a", 1), ("", 4)], "word string, cnt long")
    batch = word_counts(spark.createDataFrame([("a b",), ("",)], "line string"), "line", SPACE)
    root = f"{tmp}/totals"
    apply_batch(spark, root, batch, "b1", initial)
    again = apply_batch(spark, root, batch, "b1", initial)
    assert sorted(map(tuple, again.collect())) == [("", 5), ("a", 4), ("b", 1)]
    later = word_counts(spark.createDataFrame([("b\tc",)], "line string"), "line", TAB)
    final = apply_batch(spark, root, later, "b2")
    assert sorted(map(tuple, final.collect())) == [("", 5), ("a", 4), ("b", 2), ("c", 1)]
    assert sorted(map(tuple, current_totals(spark, root).collect())) == sorted(map(tuple, final.collect()))


def test_compacted_snapshots_read_like_batches(spark, tmp):
    t0 = dt.datetime(2026, 1, 5, 10, 30)
    src, out, ck, snaps = f"{tmp}/src", f"{tmp}/out", f"{tmp}/ck", f"{tmp}/snaps"
    waves = [[("/a", "x y", t0), ("/b", "x", t0)], [("/a", "y z", t0)], [("/c", "x x", t0)]]
    schema = _lines(spark, waves[0]).schema
    for i, wave in enumerate(waves):
        _lines(spark, wave).write.mode("append").parquet(src)
        S.run_until_caught_up(S.running_word_counts(S.parquet_arrivals(spark, src, schema), SPACE), out, ck)
        if i == 1:
            assert S.compact_published(spark, out, ["word"], snaps) is not None
            assert S.compact_published(spark, out, ["word"], snaps) is not None
    plain = S.read_published(spark, out, ["word"])
    compacted = S.read_published(spark, out, ["word"], snapshots=snaps)
    assert bag(plain.collect()) == bag(compacted.collect()) == bag([("x", 4), ("y", 2), ("z", 1)])


def test_totals_ignore_uncommitted_version(spark, tmp):
    root = f"{tmp}/totals"
    initial = spark.createDataFrame([("a", 1)], "word string, cnt long")
    batch = spark.createDataFrame([("a", 2), ("b", 1)], "word string, cnt long")
    # A version written by a run that stopped before committing it.
    spark.createDataFrame([("a", 999)], "word string, cnt long").write.parquet(f"{root}/totals/version=1")
    assert current_totals(spark, root) is None
    done = apply_batch(spark, root, batch, "b1", initial)
    assert sorted(map(tuple, done.collect())) == [("a", 3), ("b", 1)]
    assert sorted(map(tuple, apply_batch(spark, root, batch, "b1", initial).collect())) == [("a", 3), ("b", 1)]


def test_uncommitted_batch_attempt_is_ignored(spark, tmp):
    t0 = dt.datetime(2026, 1, 5, 10, 30)
    src, out, ck = f"{tmp}/src", f"{tmp}/out", f"{tmp}/ck"
    df = _lines(spark, [("/a", "x y x", t0)])
    df.write.parquet(src)
    S.run_until_caught_up(S.running_word_counts(S.parquet_arrivals(spark, src, df.schema), SPACE), out, ck)
    # An attempt written but never committed, as a crash between the two steps leaves it.
    spark.createDataFrame([("x", 999)], "word string, cnt long").write.parquet(f"{out}/data/batch_id=0/attempt=astale")
    spark.createDataFrame([("x", 999)], "word string, cnt long").write.parquet(f"{out}/data/batch_id=7/attempt=astale")
    assert bag(S.read_published(spark, out, ["word"]).collect()) == bag([("x", 2), ("y", 1)])


def test_running_key_counts_keep_null_keys(spark, tmp):
    # Made-up rows with a null name.
    rows = [("ash", 1), (None, 2), ("ash", 3), (None, 4), ("bo", 5)]
    df = spark.createDataFrame(rows, "name string, id long")
    src, out, ck, snaps = f"{tmp}/src", f"{tmp}/out", f"{tmp}/ck", f"{tmp}/snaps"
    spark.createDataFrame(rows[:2], "name string, id long").write.parquet(src)
    S.run_until_caught_up(S.running_key_counts(S.parquet_arrivals(spark, src, df.schema), "name"), out, ck)
    S.compact_published(spark, out, ["name"], snaps)
    spark.createDataFrame(rows[2:], "name string, id long").write.mode("append").parquet(src)
    S.run_until_caught_up(S.running_key_counts(S.parquet_arrivals(spark, src, df.schema), "name"), out, ck)
    got = S.read_published(spark, out, ["name"], snapshots=snaps)
    assert bag(got.collect()) == bag(df.groupBy("name").count().collect())


def test_nothing_published_before_the_first_commit(spark, tmp):
    out = f"{tmp}/out"
    # An attempt written by a run that stopped before committing anything.
    spark.createDataFrame([("x", 9)], "word string, cnt long").write.parquet(f"{out}/data/batch_id=0/attempt=aonly")
    assert S.read_published(spark, out, ["word"]).count() == 0


def test_old_files_arriving_late_are_counted(spark, tmp):
    src, out, ck = f"{tmp}/src", f"{tmp}/out", f"{tmp}/ck"
    for run in range(3):
        # Made-up words; the third run's files carry a date twenty days back.
        df = spark.createDataFrame([(f"w{run}",)], "line string")
        before = set(glob.glob(f"{src}/*.parquet"))
        df.write.mode("append").parquet(src)
        if run == 2:
            old = time.time() - 20 * 86400
            for path in set(glob.glob(f"{src}/*.parquet")) - before:
                os.utime(path, (old, old))
        S.run_until_caught_up(S.running_word_counts(S.parquet_arrivals(spark, src, df.schema), SPACE), out, ck)
    assert bag(S.read_published(spark, out, ["word"]).collect()) == bag([("w0", 1), ("w1", 1), ("w2", 1)])


def test_many_small_files_are_looked_up_by_few_tasks(spark, tmp):
    root = f"{tmp}/landing"
    os.makedirs(f"{root}/p000/d000")
    for i in range(60):
        with open(f"{root}/p000/d000/{i}.txt", "w") as f:
            f.write("a b\n")
    lines = S.text_arrivals(S.stream_session(spark), f"{root}/*/*")
    query = S.publish(S.running_word_counts(lines, SPACE), f"{tmp}/out", f"{tmp}/ck")
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(str(query.runId))]
    tasks = [tracker.getStageInfo(s).numTasks for job in jobs for s in job.stageIds if tracker.getStageInfo(s)]
    assert tasks and max(tasks) < 60
    assert bag(S.read_published(spark, f"{tmp}/out", ["word"]).collect()) == bag([("a", 60), ("b", 60)])


def test_batches_save_only_changes_of_the_state(spark, tmp):
    df = _lines(spark, [("/a", "x y x", None)])
    df.write.parquet(f"{tmp}/src")
    stream = S.parquet_arrivals(S.stream_session(spark), f"{tmp}/src", df.schema)
    S.run_until_caught_up(S.running_word_counts(stream, SPACE), f"{tmp}/out", f"{tmp}/ck")
    assert glob.glob(f"{tmp}/ck/state/**/*.changelog", recursive=True)
