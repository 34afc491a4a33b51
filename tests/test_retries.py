"""Jobs survive failed task attempts: a child process runs them on a local
master that retries tasks, with the first attempt of every task made to fail,
and the results must still be exact."""

import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent('''
    import os, sys, tempfile, glob
    sys.path.insert(0, {repo!r})
    from pyspark.sql import SparkSession, functions as F
    spark = (SparkSession.builder.master("local[2,3]").config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false").config("spark.sql.shuffle.partitions", "4")
             .getOrCreate())
    spark.sparkContext.setLogLevel("OFF")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp())
    from keytally.operators.userfn import reduce_with
    from keytally.operators.pipe import pipe_command
    from keytally.sources.sinks import write_pairs

    work = tempfile.mkdtemp()
    module = os.path.join(work, "flaky_add.py")
    with open(module, "w") as f:
        f.write(
            "from pyspark import TaskContext\\n"
            "def add(a, b):\\n"
            "    ctx = TaskContext.get()\\n"
            "    if ctx is not None and ctx.attemptNumber() == 0:\\n"
            "        raise RuntimeError('first attempt lost')\\n"
            "    return a + b\\n"
        )
    # Made-up words: one hot word, a few others.
    words = spark.createDataFrame([("hot",)] * 3000 + [("w%d" % (i % 50),) for i in range(2000)], "word string")
    rows = words.repartition(4).select("word", F.lit(1).cast("long").alias("one"))
    counts = reduce_with(spark, rows, "word", "one", module, "add", name="cnt")
    got = dict((r.word, r.cnt) for r in counts.collect())
    exact = dict((r.word, r.cnt) for r in words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt")).collect())
    assert got == exact, "reduce_with after retries"

    piped = pipe_command(spark, words.repartition(3), ["sh", "-c", "cat"], "word string")
    assert piped.count() == 5000

    out = os.path.join(work, "out")
    write_pairs(counts, out, "word", "cnt", "tuple")
    lines = [l for f in glob.glob(out + "/part-*") for l in open(f).read().splitlines()]
    assert sorted(lines) == sorted("(%s,%d)" % kv for kv in exact.items()), "written lines after retries"
    print("retries ok")
''')


def test_jobs_survive_failed_attempts(tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = tmp_path / "retry_job.py"
    script.write_text(SCRIPT.format(repo=repo))
    done = subprocess.run([sys.executable, str(script)], capture_output=True, text=True, timeout=600)
    assert "retries ok" in done.stdout, done.stderr[-3000:]
