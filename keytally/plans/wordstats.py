"""Statistics of the space word count: estimated distinct words (overall and
per file), heavy-hitter words, and quantiles of the per-word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.text import SPACE
from keytally.operators.aggregate import word_counts
from keytally.operators.sketches import count_quantiles, distinct_estimate, heavy_hitters
from keytally.operators.spelling import spelling_groups
from keytally.operators.topk import top_k
from keytally.operators.tokens import explode_tokens
from keytally.plans.data import lines_table, load
from keytally.plans.wordcount import SPACE_WORD_COUNT_PER_FILE_SQL

# Probabilities reported for the per-word count distribution.
QUANTILE_PROBABILITIES = (0.5, 0.9, 0.99, 0.999)
# A heavy hitter makes up at least this share of all tokens.
HEAVY_HITTER_SHARE = 0.001


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct space tokens over all lines (2^14 registers, 0.8% error)."""
    words = explode_tokens(lines_table(spark, data_dir), "line", SPACE)
    return distinct_estimate(words, "word", lg_k=14)


def approx_distinct_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct space tokens of every source file (2^12 registers, 1.6% error)."""
    words = explode_tokens(lines_table(spark, data_dir, "path", "line"), "line", SPACE, keep=("path",))
    return distinct_estimate(words, "word", lg_k=12, by=("path",))


def approx_heavy_hitter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space words making up at least 0.1% of all tokens, with their counts."""
    counts = word_counts(lines_table(spark, data_dir), "line", SPACE)
    return heavy_hitters(counts, HEAVY_HITTER_SHARE)


def approx_word_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of the per-word counts of the space word count."""
    counts = word_counts(lines_table(spark, data_dir), "line", SPACE)
    return count_quantiles(counts, QUANTILE_PROBABILITIES)


# Words reported per file by top_words_per_file.
TOP_WORDS_PER_FILE = 10


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent space words of every source file, ties broken by
    the word's UTF-8 bytes: ``(path, rank, word, cnt)``."""
    counts = word_counts(lines_table(spark, data_dir, "path", "line"), "line", SPACE, keep=("path",))
    best = top_k(counts, ["path"], [F.col("cnt").desc(), F.col("word").asc()], TOP_WORDS_PER_FILE)
    return best.select("path", "rank", "word", "cnt")


TOP_WORDS_PER_FILE_SQL = f"""
SELECT path, rank, word, cnt FROM (
  SELECT path, word, cnt, row_number() OVER (PARTITION BY path ORDER BY cnt DESC, word) AS rank
  FROM (
    SELECT path, word, count(*) AS cnt
    FROM (SELECT path, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                              ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM doc_lines)
    GROUP BY path, word
  )
) WHERE rank <= {TOP_WORDS_PER_FILE}
"""


def tf_idf_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every space word in every file: its count there times ln(files / files with it).

    A word of every file weighs 0.  Counts are aggregated before each shuffle."""
    lines = load(spark, data_dir, "doc_lines")
    counts = word_counts(lines, "line", SPACE, keep=("path",))
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = lines.select("path").distinct().count()
    return counts.join(holding, "word").select(
        "path", "word", "cnt", "files", (F.col("cnt") * F.log(F.lit(total) / F.col("files"))).alias("weight")
    )


TF_IDF_PER_FILE_SQL = f"""
WITH counts AS ({SPACE_WORD_COUNT_PER_FILE_SQL}),
     holding AS (SELECT word, count(*) AS files FROM counts GROUP BY word)
SELECT path, word, cnt, files, cnt * ln((SELECT count(DISTINCT path) FROM doc_lines) / files) AS weight
FROM counts JOIN holding USING (word)
"""


def word_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counted word with its neighbours by one character and their most frequent spelling."""
    counts = word_counts(lines_table(spark, data_dir), "line", SPACE)
    return spelling_groups(counts.where("word <> ''"))


SPELLING_GROUPS_SQL = """
WITH words AS (
  SELECT word, count(*) AS cnt
  FROM (
    SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(line, ' '), ' ') END) AS word
    FROM doc_lines
  )
  WHERE word <> '' GROUP BY word
), places AS (
  SELECT word, cnt, unnest(range(length(word) + 1)) AS place FROM words
), parts AS (
  SELECT word, cnt, place, substring(word, 1, place) || substring(word, place + 2) AS rest FROM places WHERE place < length(word)
), pairs AS (
  SELECT a.word, b.word AS other, b.cnt FROM parts a JOIN parts b ON a.place = b.place AND a.rest = b.rest AND a.word <> b.word
  UNION SELECT a.word, b.word, b.cnt FROM parts a JOIN words b ON a.rest = b.word
  UNION SELECT b.word, a.word, a.cnt FROM parts a JOIN words b ON a.rest = b.word
)
SELECT word, w.cnt, count(*) - 1 AS neighbours, first(other ORDER BY o.cnt DESC, encode(other)) AS spelling
FROM words w JOIN (SELECT word, word AS other, cnt FROM words UNION ALL FROM pairs) o USING (word)
GROUP BY word, w.cnt
"""
