import os
import random
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keytally.operators.native import native_function
from keytally.operators.pipe import decode_field, encode_field, pipe_command, pipe_lines, pipe_script
from keytally.operators.shipping import system_library
from keytally.operators.tablefn import table_with
from keytally.operators.userfn import aggregate_with, reduce_with
from keytally.plans.userfn import TALLY_OPS
from tests.util import bag

HERE = os.path.dirname(os.path.abspath(__file__))


@pytest.fixture(scope="module")
def module_file(tmp_path_factory):
    """A user module living outside the library, as a job would ship it."""
    folder = tmp_path_factory.mktemp("usermod")
    path = folder / "user_arith.py"
    path.write_text(
        "def total(values):\n    return sum(values.tolist())\n\n"
        "def xor(a, b):\n    return a ^ b\n\n"
        "def scalar_add(a, b):\n    return int(a) + int(b)\n"
    )
    return str(path)


@pytest.fixture(scope="module")
def keyed(spark):
    # Made-up rows: a hot key, null keys, null values, a key seen once.
    rows = [("hot", i % 97) for i in range(3000)] + [(None, 5), (None, None), ("one", 7), ("nulls", None)]
    rows += [("k%d" % (i % 13), i * 1_000_003) for i in range(400)] + [("big", 2**62), ("big", 2**62 - 1)]
    return spark.createDataFrame(rows, "k string, v long")


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_aggregate_with_equals_sum(spark, keyed, module_file, parts):
    df = keyed.repartition(parts)
    got = aggregate_with(spark, df, "k", "v", module_file, "total", name="total", combine=True)
    expected = df.groupBy("k").agg(F.sum("v").alias("total"))
    assert bag(got.collect()) == bag(expected.collect())


@pytest.mark.parametrize("parts", [1, 4, 23])
def test_reduce_with_equals_xor(spark, keyed, module_file, parts):
    df = keyed.repartition(parts)
    got = reduce_with(spark, df, "k", "v", module_file, "xor")
    expected = df.groupBy("k").agg(F.bit_xor("v").alias("folded"))
    assert bag(got.collect()) == bag(expected.collect())


def test_partials_emitted_early_still_merge(spark, keyed, module_file):
    df = keyed.repartition(2)
    folded = reduce_with(spark, df, "k", "v", module_file, "xor", carry_limit=3)
    assert bag(folded.collect()) == bag(df.groupBy("k").agg(F.bit_xor("v").alias("folded")).collect())
    total = aggregate_with(spark, keyed.repartition(2), "k", "v", module_file, "total", combine=True, carry_limit=3)
    assert bag(total.collect()) == bag(keyed.groupBy("k").agg(F.sum("v").alias("total")).collect())


def test_reduce_with_scalar_function(spark, keyed, module_file):
    df = keyed.where(F.col("v").isNotNull()).repartition(5)
    got = reduce_with(spark, df, "k", "v", module_file, "scalar_add", name="s")
    assert bag(got.collect()) == bag(df.groupBy("k").agg(F.sum("v").alias("s")).collect())


def test_missing_module_function_fails(spark, keyed, module_file):
    with pytest.raises(Exception):
        reduce_with(spark, keyed, "k", "v", module_file, "no_such_function").collect()


@pytest.fixture(scope="module")
def libm_copy(tmp_path_factory):
    folder = tmp_path_factory.mktemp("native")
    target = folder / "libm-copy.so"
    shutil.copyfile(system_library("m"), target)
    return str(target)


def test_native_sqrt(spark, libm_copy):
    sqrt = native_function(spark, libm_copy, "sqrt")
    df = spark.createDataFrame([(4,), (2,), (None,), (0,)], "x int").repartition(3)
    got = df.select("x", sqrt("x").alias("r"), F.sqrt("x").alias("e")).collect()
    for r in got:
        assert r.r == r.e


def test_native_unknown_symbol_fails(spark, libm_copy):
    nope = native_function(spark, libm_copy, "no_such_symbol_here")
    with pytest.raises(Exception, match="no_such_symbol_here"):
        spark.range(3).select(nope("id")).collect()


# Made-up values that must survive a round trip through a command unchanged.
ODD_TEXT = ["plain", "tab\there", "two\nlines", "crlf\r\nend", "back\\slash", "\\N", "\\0", "", None, "x" * 20000, "日本\t語"]


@pytest.mark.parametrize("parts", [1, 4])
def test_cat_round_trip(spark, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ODD_TEXT)] + [(None, "null id")], "id long, s string")
    got = pipe_command(spark, df, ["cat"], "id long, s string", partitions=parts)
    assert bag(got.collect()) == bag(df.collect())


def test_upper_case_command(spark):
    df = spark.createDataFrame([(1, "mira ä\tz"), (2, None), (3, "Ünï b")], "id long, name string")
    got = pipe_command(spark, df, ["tr", "a-z", "A-Z"], "id long, name string", env={"LC_ALL": "C"})
    assert sorted(got.collect()) == [(1, "MIRA ä\tZ"), (2, None), (3, "ÜNï B")]


def test_command_runs_for_empty_partitions(spark):
    df = spark.createDataFrame([("a",)], "s string").repartition(4)
    got = pipe_command(spark, df, ["sh", "-c", "cat; echo started"], "s string", partitions=4)
    assert sorted(r.s for r in got.collect()) == ["a"] + ["started"] * 4


def test_failing_command_reports_status(spark):
    df = spark.createDataFrame([("a",)], "s string")
    with pytest.raises(Exception, match="status 3"):
        pipe_command(spark, df, ["sh", "-c", "echo oops >&2; exit 3"], "s string").collect()


def test_large_partition_does_not_deadlock(spark):
    df = spark.range(200000).select(F.col("id"), F.repeat(F.lit("z"), 50).alias("s")).coalesce(1)
    got = pipe_command(spark, df, ["cat"], "id long, s string")
    assert got.count() == 200000


def test_shipped_script(spark, tmp):
    script = os.path.join(tmp, "tagger.sh")
    with open(script, "w") as f:
        f.write('p=$(cat side.txt)\nwhile IFS= read -r l; do printf "%s:%s:%s:%s\\n" "$1" "$TAG" "$p" "$l"; done\n')
    side = os.path.join(tmp, "side.txt")
    with open(side, "w") as f:
        f.write("file")
    df = spark.createDataFrame([("GEO-214 ",), ("geo-214",)], "c string")
    got = pipe_script(spark, df, script, "line string", args=["arg"], env={"TAG": "env"}, files=[side])
    assert sorted(r.line for r in got.collect()) == ["arg:env:file:GEO-214 ", "arg:env:file:geo-214"]


def test_escape_letters_survive_case_changes(spark):
    df = spark.createDataFrame([("a\\Tb\\Nc\\R\\S\\st",), ("\\0",)], "s string")
    got = [r[0] for r in df.select(decode_field(F.col("s"), StringType())).collect()]
    assert got == ["a\tb\nc\r\\\\t", None]


def test_unloadable_module_fails_and_leaves_no_output(spark, tmp):
    from keytally.sources.sinks import write_pairs

    broken = os.path.join(tmp, "broken_arith.py")
    with open(broken, "w") as f:
        f.write("raise ImportError('cannot load on this worker')\n")
    words = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1)], "word string, one long")
    counts = reduce_with(spark, words, "word", "one", broken, "add", name="cnt")
    out = os.path.join(tmp, "out")
    with pytest.raises(Exception, match="cannot load"):
        write_pairs(counts, out, "word", "cnt", "tuple")
    assert not [f for f in os.listdir(out) if f.startswith("part-")] if os.path.exists(out) else True


def test_unloadable_native_library_fails(spark, tmp):
    fake = os.path.join(tmp, "not-a-library.so")
    with open(fake, "w") as f:
        f.write("just text")
    call = native_function(spark, fake, "sqrt")
    with pytest.raises(Exception):
        spark.range(2).select(call("id")).collect()


def test_random_fields_survive_encoding(spark):
    # Made-up values full of the characters that need escapes.
    rng = random.Random(7)
    values = [None, ""] + ["".join(rng.choices("ab\\\t\n\r N0TSs", k=rng.randrange(9))) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    text = df.select("s", encode_field(F.col("s"), StringType()).alias("text"))
    got = text.select(
        "s", "text", decode_field(F.col("text"), StringType()), decode_field(F.upper("text"), StringType())
    ).collect()
    for value, encoded, same, upper in got:
        assert "\n" not in encoded and "\t" not in encoded and "\r" not in encoded
        assert same == value
        assert upper == (None if value is None else value.upper())


def test_every_type_comes_back_from_a_command(spark):
    # Made-up rows; the text of their values changes case on the way.
    df = spark.sql(
        "select * from values "
        "(timestamp'2026-01-05 10:30:00.123456', date'2026-02-01', 12345678901.25bd, 1.5e300d, true, 'x'), "
        "(null, null, null, null, null, null) as t(at, on_day, exact, wide, yes, s)"
    )
    for argv in (["cat"], ["tr", "a-z", "A-Z"], ["tr", "A-Z", "a-z"]):
        got = pipe_command(spark, df.drop("s"), argv, df.drop("s").schema)
        assert bag(got.collect()) == bag(df.drop("s").collect())
    with pytest.raises(Exception, match="no int"):
        pipe_command(spark, df.select("s"), ["cat"], "n int").collect()


def test_plain_lines_are_not_escaped(spark):
    df = spark.createDataFrame([("a\\tb\tc",), ("",), ("  ",)], "line string")
    got = pipe_lines(spark, df, ["sed", "/^$/d"], partitions=2)
    assert sorted(r.line for r in got.collect()) == ["  ", "a\\tb\tc"]


def test_error_output_is_marked_when_shortened(spark):
    df = spark.createDataFrame([("a",)], "line string")
    with pytest.raises(Exception, match=r"\[shortened\] \.\.\.tail"):
        pipe_lines(spark, df, ["sh", "-c", "printf 'head and tail' >&2; exit 1"], error_bytes=4).collect()


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_function_sees_the_whole_group(spark, keyed, tmp, parts):
    module = os.path.join(tmp, "whole.py")
    with open(module, "w") as f:
        f.write("def size(values, counts):\n    return int(counts.sum())\n")
    got = aggregate_with(spark, keyed.repartition(parts), "k", "v", module, "size", name="n")
    expected = keyed.groupBy("k").agg(F.nullif(F.count("v"), F.lit(0)).alias("n"))
    assert bag(got.collect()) == bag(expected.collect())


def test_group_longer_than_a_batch_is_one_call(spark, tmp):
    module = os.path.join(tmp, "calls.py")
    with open(module, "w") as f:
        f.write("def distinct(values, counts):\n    return len(values)\n")
    df = spark.range(50_000).select(F.lit("hot").alias("k"), F.col("id").alias("v"))
    assert aggregate_with(spark, df, "k", "v", module, "distinct").collect() == [("hot", 50_000)]


def test_edited_module_takes_effect(spark, tmp):
    module = os.path.join(tmp, "edited.py")
    df = spark.createDataFrame([("a", 1)], "k string, v long")
    for answer in (1, 2):
        with open(module, "w") as f:
            f.write(f"def answer(values, counts):\n    return {answer}\n")
        assert aggregate_with(spark, df, "k", "v", module, "answer").collect() == [("a", answer)]


def test_fold_past_64_bits_fails(spark, tmp):
    module = os.path.join(tmp, "adding.py")
    with open(module, "w") as f:
        f.write("def add(a, b):\n    return a + b\n")
    df = spark.createDataFrame([("a", 2**62), ("a", 2**62)], "k string, v long")
    with pytest.raises(Exception, match="too large"):
        reduce_with(spark, df, "k", "v", module, "add").collect()


def test_native_integers_stay_exact_beside_nulls(spark):
    labs = native_function(spark, system_library("c"), "labs", ("bigint",), "bigint")
    df = spark.createDataFrame([(-(2**53) - 1,), (None,), (7,)], "x long").coalesce(1)
    assert [r[0] for r in df.select(labs("x")).collect()] == [2**53 + 1, None, 7]


def test_malformed_command_output_fails(spark):
    df = spark.createDataFrame([(1, "a")], "id long, s string")
    with pytest.raises(Exception, match="fields, expected 2"):
        pipe_command(spark, df, ["sh", "-c", "cat; printf 'only-one-field\\n'; sleep 30"], "id long, s string").collect()


def test_pairwise_fold_matches_plain_fold():
    import functools

    import numpy as np
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from keytally.operators.userfn import _fold_runs, _pairwise

    calls = []

    def xor(a, b):
        calls.append(len(np.atleast_1d(a)))
        return a ^ b

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=9), min_size=1, max_size=12))
    def check(runs):
        vals = np.array([v for run in runs for v in run], dtype=np.int64)
        starts = np.cumsum([0] + [len(r) for r in runs[:-1]]).astype(np.int64)
        calls.clear()
        got = _fold_runs(vals, starts, _pairwise(xor))
        assert got.tolist() == [functools.reduce(lambda a, b: a ^ b, run) for run in runs]
        # Two values merged per pair: n - 1 merges per run, none for a run of one.
        assert sum(calls) == sum(len(r) - 1 for r in runs)

    check()


def test_missing_command_fails(spark):
    df = spark.createDataFrame([("a",)], "s string")
    with pytest.raises(Exception, match="no-such-command-here"):
        pipe_command(spark, df, ["no-such-command-here"], "s string").collect()


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_not_a_number_is_one_key(spark, module_file, parts):
    rows = [(float("nan"), 1), (0.5, 8), (float("nan"), 2), (None, 5), (float("nan"), 4)]
    df = spark.createDataFrame(rows, "k double, v long").repartition(parts)
    expected = bag([(float("nan"), 7), (0.5, 8), (None, 5)])
    assert bag(reduce_with(spark, df, "k", "v", module_file, "xor").collect()) == expected
    assert bag(aggregate_with(spark, df, "k", "v", module_file, "total", combine=True).collect()) == expected
    assert bag(aggregate_with(spark, df, "k", "v", TALLY_OPS, "total").collect()) == expected


def test_table_function_sees_whole_groups(spark, tmp):
    """Made-up rows: a hot key, a null key, keys with one value or only nulls."""
    path = os.path.join(tmp, "spans.py")
    with open(path, "w") as f:
        f.write("def gaps(values, counts):\n    yield int(counts.sum()), None\n    yield from zip(values[:-1].tolist(), values[1:].tolist())\n")
    rows = [("hot", i % 5) for i in range(900)] + [(None, 3), (None, 1), ("one", 7), ("nulls", None), ("hot", None)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(7)
    expected = [("hot", 900, None), *(("hot", i, i + 1) for i in range(4)), (None, 2, None), (None, 1, 3), ("one", 1, None)]
    assert bag(table_with(spark, df, "k", "v", path, "gaps", "a long, b long").collect()) == bag(expected)
    with pytest.raises(Exception, match="no attribute"):
        table_with(spark, df, "k", "v", path, "missing", "a long, b long").collect()
