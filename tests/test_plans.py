"""Shape of the physical plans: no Python in the built-in jobs, partial
aggregation before the shuffle, and scans that read only the columns used."""

from pyspark.sql import functions as F

from keytally.functions.text import SPACE
from keytally.operators.aggregate import count_by_key, word_counts
from keytally.operators.project import field_at
from keytally.plans import wordcount
from keytally.plans.data import load, table_path


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_plan(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(word_counts(load(spark, small_dir, "doc_lines"), "line", SPACE))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("HashAggregate") == 2 and plan.count("Exchange") == 1
    assert "partial_count" in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_first_column_reads_one_column(spark, small_dir):
    df = spark.read.parquet(table_path(small_dir, "student"))
    plan = plan_of(count_by_key(field_at(df, 0), "name"))
    assert "ReadSchema: struct<name:string>" in plan


def test_filters_reach_the_scan(spark, small_dir):
    df = load(spark, small_dir, "course_marks").where(F.col("dt") == "2026-01-05")
    plan = plan_of(count_by_key(df, "course"))
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,2026-01-05)]" in plan


def test_ordered_output_sorts_distinct_words_only(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        from keytally.sources.sinks import pair_lines

        counts = word_counts(load(spark, small_dir, "doc_lines"), "line", SPACE)
        plan = plan_of(pair_lines(counts, "word", "cnt", "tsv", ordered=True))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "rangepartitioning" in plan and "hashpartitioning" in plan
    assert plan.index("rangepartitioning") < plan.index("partial_count")


def test_split_query_has_no_shuffle(spark, small_dir):
    assert "Exchange" not in plan_of(wordcount.split_space(spark, small_dir))


def test_top_words_limit_before_shuffle(spark, small_dir):
    from keytally.plans import wordstats

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(wordstats.top_words_per_file(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(path#" in line and "word#" not in line)
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    # The partial limit runs in the map tasks, below (after) the shuffle in the plan text.
    assert partial > exchange


def test_count_to_table_reads_one_column(spark, small_dir):
    from pyspark.sql.types import IntegerType, StructField, StructType

    from keytally.operators.project import conform, select_field

    target = StructType([StructField("age", IntegerType()), StructField("cnt", IntegerType())])
    keys = select_field(load(spark, small_dir, "student"), "age", IntegerType())
    plan = plan_of(conform(count_by_key(keys, "age", nulls="error"), target))
    assert "ReadSchema: struct<age:int>" in plan
    assert "Python" not in plan


def test_totals_merge_reads_totals_without_shuffle(spark, tmp_path):
    from keytally.streaming.totals import apply_batch, current_totals

    root = str(tmp_path / "totals")
    first = spark.createDataFrame([(f"w{i}", 1) for i in range(500)], "word string, cnt long")
    apply_batch(spark, root, first, "b1", buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    batch = spark.createDataFrame([("w1", 2), ("new", 1)], "word string, cnt long")
    base = current_totals(spark, root)
    joined = base.alias("t").join(batch.groupBy("word").agg(F.sum("cnt").alias("cnt")).alias("b"), "word", "full_outer")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(joined)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "v_" in line)
    assert "Bucketed: true" in scan
    assert plan.count("Exchange hashpartitioning") == 1


def test_shipped_aggregate_combines_before_its_one_shuffle(spark, small_dir, tmp_path):
    from keytally.operators.userfn import aggregate_with

    module = tmp_path / "plan_sum.py"
    module.write_text("def total(values):\n    return sum(values.tolist())\n")
    marks = load(spark, small_dir, "course_marks")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(aggregate_with(spark, marks, "course", "mark", str(module), "total", combine=True))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange" in line]
    arrow = [i for i, line in enumerate(lines) if "MapInArrow" in line]
    assert len(exchanges) == 1 and "hashpartitioning(course" in lines[exchanges[0]]
    # One Python pass above the shuffle (final) and one below it (map-side partials).
    assert len(arrow) == 2 and arrow[0] < exchanges[0] < arrow[1]
    assert "ReadSchema: struct<course:string,mark:int>" in plan


def test_returned_counts_read_the_stored_copy(spark, small_dir):
    from keytally.plans.frequency import lines_per_file
    from keytally.plans.wordcount import word_count_tab

    for job in (word_count_tab, lines_per_file):
        files = job(spark, small_dir).inputFiles()
        assert files and not [f for f in files if "doc_lines" in f]


def test_published_rows_are_hashed_not_sorted(spark, tmp_path):
    from keytally.streaming.counts import read_published

    out = str(tmp_path)
    spark.createDataFrame([("x", 1)], "word string, cnt long").write.parquet(f"{out}/data/batch_id=0/attempt=a0")
    spark.createDataFrame([(0, "a0", 1)], "batch_id long, attempt string, committed_ns long").write.parquet(f"{out}/commits")
    plan = plan_of(read_published(spark, out, ["word"]))
    assert "HashAggregate" in plan and "Sort" not in plan
