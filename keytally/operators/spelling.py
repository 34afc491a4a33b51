"""Words that differ by one character."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.session import stored

#: Words of more characters are indexed only if another word shares half of them.
LONG = 12


def spelling_groups(counts: DataFrame, word: str = "word", count: str = "cnt") -> DataFrame:
    """Adds to counted distinct words their ``neighbours`` and most frequent ``spelling``.

    Neighbours are words that one inserted, removed or replaced character (a Unicode code
    point) turns into each other.  ``neighbours`` is how many there are; ``spelling`` is the
    one with the highest count among them and the word itself, the first in UTF-8 byte
    order if several have it.

    The index has each word, and each word with each of its characters left out, as a
    128-bit hash.  Words that agree when the same place is left out differ there only; a
    word that equals another one with a character left out is that word's neighbour.  Either
    way a group has at most as many words as there are characters for one place, so no group
    grows with the input, and words of any length are indexed without copying them.  The
    index is moved once, without long words that share neither half with another one."""
    # The lower of two numbers is the better spelling: more frequent, or first among equals.
    ordered = counts.select(F.col(word).alias("word"), F.col(count).alias("cnt")).where("word IS NOT NULL").orderBy(F.desc("cnt"), "word")
    words = stored(ordered.withColumn("id", F.monotonically_increasing_id()), "words")
    index = _may_meet(words).select("id", F.inline(F.transform(F.sequence(F.lit(0), F.length("word")), _left_out))).repartition("a", "b")
    same, place = Window.partitionBy("a", "b"), Window.partitionBy("a", "b", "at")
    met = (
        index.withColumn("n", F.count(F.lit(1)).over(place)).withColumn("best", F.min("id").over(place))
        .withColumn("short", F.max(F.when(F.col("at") == 0, F.col("id"))).over(same))
        .where("at > 0 AND (n > 1 OR short IS NOT NULL)")
    )
    link = lambda id, n, best: F.struct(F.col(id).alias("id"), n.cast("long").alias("n"), F.col(best).alias("best"))
    removed = (F.col("short").isNotNull()) & ~F.col("repeats")
    links = F.array(
        F.when(F.col("n") > 1, link("id", F.col("n") - 1, "best")),
        F.when(removed, link("id", F.lit(1), "short")),
        F.when(removed, link("short", F.lit(1), "id")),
    )
    found = (
        met.select(F.inline(F.array_compact(links)))
        .groupBy("id").agg(F.sum("n").alias("neighbours"), F.min("best").alias("best"))
    )
    grouped = words.join(found, "id", "left").select(
        "word", "cnt", F.coalesce("neighbours", F.lit(0).cast("long")).alias("neighbours"), F.least("id", "best").alias("id")
    )
    names = words.select("id", F.col("word").alias("spelling"))
    return grouped.join(names, "id").select(F.col("word").alias(word), F.col("cnt").alias(count), "neighbours", "spelling")


def _may_meet(words: DataFrame) -> DataFrame:
    """Without long words that have no neighbour for sure, as they share neither half with any other.

    One changed character leaves one half of a word as it is.  Words whose lengths differ by
    one are halved at the same length too, since each is halved at its own and at the next
    shorter word's."""
    size = F.length("word")
    half = lambda at: [F.xxhash64(F.lit(0), F.substring("word", F.lit(1), at)), F.xxhash64(F.lit(1), F.substring("word", size - at + 1, at))]
    halves = F.array_distinct(F.array(*half(F.floor(size / 2).cast("int")), *half(F.floor((size - 1) / 2).cast("int"))))
    keys = words.where(size >= LONG).select("id", F.explode(halves).alias("half"))
    near = keys.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("half"))).where("n > 1").select("id")
    return words.where(size <= LONG).unionByName(words.where(size > LONG).join(near, "id", "left_semi"))


def _left_out(at: F.Column) -> F.Column:
    """The word without its character ``at``, the whole word for 0, and whether that character
    ``repeats`` the one before: any character of a run can be left out, with the same result."""
    rest = F.concat(F.substring("word", F.lit(1), at - 1), F.substring("word", at + 1, F.length("word")))
    repeats = (at > 1) & (F.substring("word", at, F.lit(1)) == F.substring("word", at - 1, F.lit(1)))
    return F.struct(*_hash(rest), at.alias("at"), repeats.alias("repeats"))


def _hash(text: F.Column) -> list[F.Column]:
    """128 bits of ``text``, so that different texts do not meet."""
    return [F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")]
