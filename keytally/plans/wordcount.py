"""Word-count jobs: tab tokens written as key-sorted ``word<TAB>count`` lines,
space tokens written as ``(word,count)`` lines, and their variants.

The plan of every count is Scan -> Generate(explode) -> partial HashAggregate
-> Exchange hashpartitioning(word) -> final HashAggregate, with nothing leaving
the JVM.  Key-sorted output adds one range Exchange over the distinct words,
which are already one row each, so a hot word cannot skew it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.render import parse_pair
from keytally.functions.text import SPACE, TAB, split_tokens, text_lines, token_count
from keytally.operators.aggregate import word_counts
from keytally.operators.tokens import explode_tokens
from keytally.plans.data import catalog_with, lines_table, load, table_path
from keytally.session import work_path
from keytally.sources.files import read_lines
from keytally.sources.paths import split_path_list
from keytally.sources.sinks import read_positioned_lines, read_written_lines, write_counts
from keytally.sources.tables import read_table


def count_words_to_folder(
    lines: DataFrame,
    output: str,
    sep: str,
    style: str,
    ordered: bool,
    inputs: Iterable[str] = (),
    report: str | None = None,
) -> DataFrame:
    """Count ``sep`` tokens of ``lines.line``, replace ``output`` with the pairs and
    return them as ``(word, cnt)``; a ``report`` folder gets ``word: count`` lines."""
    return write_counts(word_counts(lines, "line", sep), output, style, ordered, inputs, report)


def word_count_tab_files(spark: SparkSession, inputs: str, output: str) -> DataFrame:
    """Tab word count over text files, written as key-sorted ``word<TAB>count`` lines."""
    return count_words_to_folder(read_lines(spark, inputs), output, TAB, "tsv", True, split_path_list(inputs))


def word_count_space_files(
    spark: SparkSession, inputs: str, output: str, report: str | None = None
) -> DataFrame:
    """Space word count over text files, written as ``(word,count)`` lines."""
    return count_words_to_folder(
        read_lines(spark, inputs), output, SPACE, "tuple", False, split_path_list(inputs), report
    )


# ---------------------------------------------------------------------------
# Jobs over the lines table ``doc_lines`` (path, line_no, line, ...).


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "doc_lines")


def word_count_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space word count of every line, written as ``(word,count)`` lines."""
    out = work_path(spark, "word-count-space")
    return count_words_to_folder(lines_table(spark, data_dir), out, SPACE, "tuple", False, [table_path(data_dir, "doc_lines")])


def word_count_space_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space word count written as ``(word,count)`` lines plus a ``word: count``
    report folder; the report's lines are read back."""
    out, report = work_path(spark, "word-count-space"), work_path(spark, "word-count-report")
    count_words_to_folder(
        lines_table(spark, data_dir), out, SPACE, "tuple", False, [table_path(data_dir, "doc_lines")], report
    )
    return read_written_lines(spark, report)


def word_count_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab word count of every line, written as key-sorted ``word<TAB>count`` lines."""
    out = work_path(spark, "word-count-tab")
    return count_words_to_folder(lines_table(spark, data_dir), out, TAB, "tsv", True, [table_path(data_dir, "doc_lines")])


def word_count_space_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space word count written as key-sorted ``word<TAB>count`` lines (a word
    may hold tabs; the count is after the last one)."""
    out = work_path(spark, "word-count-space-ordered")
    return count_words_to_folder(lines_table(spark, data_dir), out, SPACE, "tsv", True, [table_path(data_dir, "doc_lines")])


def key_ordered_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab word counts written in global key order over several files, read
    back as each word's 1-based line position across the files in name order."""
    out = work_path(spark, "key-ordered")
    count_words_to_folder(lines_table(spark, data_dir), out, TAB, "tsv", True, [table_path(data_dir, "doc_lines")])
    positioned = read_positioned_lines(spark, out)
    word, _ = parse_pair(F.col("line"), "tsv")
    return positioned.select(word.alias("word"), F.col("pos"))


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space word count kept apart per source file: ``(path, word, cnt)``."""
    return word_counts(lines_table(spark, data_dir, "path", "line"), "line", SPACE, keep=("path",))


def word_count_over_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space word count over the multi-line ``remarks`` column of the catalog
    table ``student``: values are broken into lines first."""
    db = catalog_with(spark, data_dir, "student")
    lines = read_table(spark, db, "student").select(F.explode(text_lines("remarks")).alias("line"))
    return word_counts(lines, "line", SPACE)


def hourly_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space word counts per UTC hour of ``written_at`` over the whole lines
    table (lines without a writing time left out): the result the hourly
    stream converges to, for reconciling it."""
    from keytally.streaming.counts import hourly_word_counts

    return hourly_word_counts(lines_table(spark, data_dir, "written_at", "line"))


def word_frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct space words occur exactly ``cnt`` times, for every count."""
    counts = word_counts(lines_table(spark, data_dir), "line", SPACE)
    return counts.groupBy("cnt").agg(F.count(F.lit(1)).alias("words"))


def split_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its tab tokens."""
    return _lines(spark, data_dir).select("path", "line_no", split_tokens("line", TAB).alias("tokens"))


def split_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its space tokens."""
    return _lines(spark, data_dir).select("path", "line_no", split_tokens("line", SPACE).alias("tokens"))


def explode_tab_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tab token occurrence, tagged with its line."""
    return explode_tokens(_lines(spark, data_dir), "line", TAB, keep=("path", "line_no"))


def explode_space_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space token occurrence, tagged with its line."""
    return explode_tokens(_lines(spark, data_dir), "line", SPACE, keep=("path", "line_no"))


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab and space token counts of every line."""
    return _lines(spark, data_dir).select(
        "path", "line_no", token_count("line", TAB).alias("n_tab"), token_count("line", SPACE).alias("n_space")
    )


def merge_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 64-bit total per word over the rows earlier runs appended to ``word_totals``."""
    totals = load(spark, data_dir, "word_totals")
    return totals.groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt"))


# ---------------------------------------------------------------------------
# SQL (DuckDB, tables as views under their own names) stating the
# results above independently of Spark.  The token rule in SQL: the empty line
# is one empty token, a non-empty line of only separators has none, otherwise
# split the line without its trailing separators.


def _tokens_sql(sep_sql: str) -> str:
    return (
        f"CASE WHEN line = '' THEN [''] "
        f"WHEN rtrim(line, {sep_sql}) = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim(line, {sep_sql}), {sep_sql}) END"
    )


SPACE_TOKENS_SQL = _tokens_sql("' '")
TAB_TOKENS_SQL = _tokens_sql("chr(9)")

SPACE_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest({SPACE_TOKENS_SQL}) AS word FROM doc_lines)
GROUP BY word
"""

TAB_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest({TAB_TOKENS_SQL}) AS word FROM doc_lines)
GROUP BY word
"""

TAB_WORD_POSITIONS_SQL = f"""
SELECT word, row_number() OVER (ORDER BY word) AS pos
FROM (SELECT DISTINCT unnest({TAB_TOKENS_SQL}) AS word FROM doc_lines)
"""

SPACE_WORD_COUNT_PER_FILE_SQL = f"""
SELECT path, word, count(*) AS cnt
FROM (SELECT path, unnest({SPACE_TOKENS_SQL}) AS word FROM doc_lines)
GROUP BY path, word
"""

REMARKS_WORD_COUNT_SQL = f"""
WITH lines AS (
  SELECT unnest(CASE WHEN body = '' THEN [''] ELSE string_split_regex(body, '\\r\\n|\\r|\\n') END) AS line
  FROM (SELECT regexp_replace(remarks, '(\\r\\n|\\r|\\n)$', '') AS body FROM student WHERE remarks IS NOT NULL)
)
SELECT word, count(*) AS cnt
FROM (SELECT unnest({SPACE_TOKENS_SQL}) AS word FROM lines)
GROUP BY word
"""

WORD_FREQUENCY_SPECTRUM_SQL = f"""
SELECT cnt, count(*) AS words FROM ({SPACE_WORD_COUNT_SQL}) GROUP BY cnt
"""

TAB_SPLIT_SQL = f"SELECT path, line_no, {TAB_TOKENS_SQL} AS tokens FROM doc_lines"
SPACE_SPLIT_SQL = f"SELECT path, line_no, {SPACE_TOKENS_SQL} AS tokens FROM doc_lines"
TAB_TOKEN_ROWS_SQL = f"SELECT path, line_no, unnest({TAB_TOKENS_SQL}) AS word FROM doc_lines"
SPACE_TOKEN_ROWS_SQL = f"SELECT path, line_no, unnest({SPACE_TOKENS_SQL}) AS word FROM doc_lines"
TOKENS_PER_LINE_SQL = f"""
SELECT path, line_no, len({TAB_TOKENS_SQL})::BIGINT AS n_tab, len({SPACE_TOKENS_SQL})::BIGINT AS n_space
FROM doc_lines
"""

MERGED_WORD_TOTALS_SQL = "SELECT word, sum(cnt)::BIGINT AS cnt FROM word_totals GROUP BY word"

SPACE_WORD_REPORT_LINES_SQL = f"""
SELECT word || ': ' || count(*) AS line
FROM (SELECT unnest({SPACE_TOKENS_SQL}) AS word FROM doc_lines)
GROUP BY word
"""

HOURLY_SPACE_WORD_COUNT_SQL = f"""
SELECT hour_start, word, count(*) AS cnt
FROM (
  SELECT date_trunc('hour', written_at::TIMESTAMP) AS hour_start, unnest({SPACE_TOKENS_SQL}) AS word
  FROM doc_lines WHERE written_at IS NOT NULL
)
GROUP BY hour_start, word
"""
