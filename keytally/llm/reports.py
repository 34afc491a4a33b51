"""The operators applied to a folder of standard tables, one job each.

Every job reads its whole table and reduces the operator's output (token ids,
kept bytes, spans, extracted texts) to counts and digests per row.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm import alignment, mixing, neighbours, pages, pieces, repeats, search, secrets, simhash, tokenfiles, toxicity, warc
from keytally.llm.common import stored
from keytally.llm.vectors import usable
from keytally.plans.data import load
from keytally.session import work_path


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.recode_pieces(docs, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.col("id_text").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_copies(load(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to measure it."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.add_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def _joined(spans: str) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the known kinds and where all of them lie."""
    found = secrets.find_secrets(load(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = found.withColumn("known", F.filter("secrets", lambda s: s["kind"] != "format"))
    return known.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_joined("known").cast("binary"), 256).alias("base_sha256"),
        _joined("secrets").alias("spans"),
    )


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token ids to flat files and reads back where each one lies."""
    manifest = tokenfiles.write_tokens(load(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return tokenfiles.read_tokens(manifest).select(
        F.col("key").alias("doc_id"), "start", F.size("ids").cast("long").alias("n_tokens"), F.col("crc32").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with source weights 5, 2, 1 in turn takes from each document."""
    docs = load(spark, data_dir, "documents")
    sized = stored(docs.select(F.col("doc_id").alias("key"), "source", mixing.count_words("text").alias("size")), "sizes")
    sources, drawn = mixing.mix(sized)
    targets = spark.createDataFrame([(s.name, s.size, s.target) for s in sources], "name string, source_size long, target double")
    taken = drawn.groupBy("key").agg(F.sum("words").alias("taken"))
    return (
        sized.join(taken, "key", "left")
        .join(targets, F.col("source").eqNullSafe(F.col("name")))
        .select(F.col("key").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def best_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every 50th one, in steps of 1/256."""
    rows = load(spark, data_dir, "embeddings").where(usable("embedding"))
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 256))
    return search.top_products(rows.select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return neighbours.near_vectors(load(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = pages.extract_text(load(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once passages of 100 bytes that came earlier are cut."""
    found = repeats.remove_repeats(load(spark, data_dir, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    columns = {
        "n_a": ("long", lambda a: len(a.left_ids)),
        "n_b": ("long", lambda a: len(a.right_ids)),
        "n_groups": ("long", lambda a: len(a.left_cuts)),
        "found": ("struct<links: array<long>, times: array<int>>", lambda a: a.distinct_links()),
        "groups_sha256": ("string", lambda a: hashlib.sha256(a.groups().encode()).hexdigest() if len(a.left_ids) else ""),
        "n_links": ("long", lambda a: len(a.left_cuts)),
    }
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    aligned = alignment.align_tokens(docs, *files, columns=columns, keep_text=False)
    aligned = stored(aligned.select("*", "found.*").drop("found"), "aligned")
    scored = alignment.score_links(aligned, alignment.link_counts(aligned, times="times"), times="times", keep_links=False)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_best", "count_sum", "n_links")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all web pages to archives, equal ones once, and reads back what each record says."""
    folder = work_path(spark, "archives")
    warc.write_archives(load(spark, data_dir, "pages"), folder)
    key = lambda column: F.replace(column, F.lit("urn:key:")).cast("long")
    return warc.read_archives(spark, folder, payload=False).select(
        key("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", key("refers_to").alias("refers_to")
    )
