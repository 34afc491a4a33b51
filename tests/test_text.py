from hypothesis import given, settings
from hypothesis import strategies as st

from keytally.functions.text import SPACE, TAB, split_tokens, text_lines, token_count
from tests.util import split_dropping_trailing

# Lines and their tab and space tokens.
CASES = [
    ("a b a", ["a b a"], ["a", "b", "a"]),
    ("a\tb\ta", ["a", "b", "a"], ["a\tb\ta"]),
    ("", [""], [""]),
    (" a  b  ", [" a  b  "], ["", "a", "", "b"]),
    ("\ta\t\tb\t\t", ["", "a", "", "b"], ["\ta\t\tb\t\t"]),
    ("  ", ["  "], []),
    ("\t\t", [], ["\t\t"]),
    ("A a, 中", ["A a, 中"], ["A", "a,", "中"]),
    ("a b　c", ["a b　c"], ["a b　c"]),
]


def test_split_fixture_lines(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "line string")
    rows = df.select("line", split_tokens("line", TAB).alias("t"), split_tokens("line", SPACE).alias("s")).collect()
    got = {r.line: (r.t, r.s) for r in rows}
    for line, tab, space in CASES:
        assert got[line] == (tab, space), repr(line)


def test_null_line_has_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "line string")
    r = df.select(split_tokens("line", SPACE).alias("t"), token_count("line", SPACE).alias("n")).first()
    assert r.t is None and r.n == 0


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="a \tb", max_size=7), min_size=1, max_size=30))
def test_split_matches_plain_model(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = df.select(split_tokens("line", TAB).alias("t"), split_tokens("line", SPACE).alias("s")).collect()
    for line, r in zip(lines, rows):
        assert r.t == split_dropping_trailing(line, "\t")
        assert r.s == split_dropping_trailing(line, " ")


def test_other_separator_is_quoted(spark):
    df = spark.createDataFrame([("a.b..",)], "line string")
    assert df.select(split_tokens("line", ".").alias("t")).first().t == ["a", "b"]


def test_text_lines(spark):
    values = ["a\r\nb\rc\nd", "x\n", "", "\n", "a\n\n", None, "one", "\r", "a\n\r"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.l for r in df.select(text_lines("v").alias("l")).collect()]
    assert got == [["a", "b", "c", "d"], ["x"], [""], [""], ["a", ""], None, ["one"], [""], ["a", ""]]
