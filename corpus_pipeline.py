"""Cleans a document corpus for training, stage by stage.

Toxic documents go, one document of each group of near copies stays, credentials
are masked, the sources are mixed to their target weights, and the remaining texts
are turned into token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm import mixing, pieces, secrets, simhash, toxicity
from keytally.llm.common import stored
from keytally.plans.data import load

#: Toxicity from which a document is left out.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below ``TOXIC``, judged by a classifier trained on the labelled ones."""
    model = toxicity.train(load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels"))
    scored = toxicity.add_scores(docs, model, score="_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC).drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    kept = simhash.near_copies(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept.distinct(), "doc_id", "left_semi").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return _measured(secrets.redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' words mixed by source; a document may come again or be cut."""
    return _measured(mixing.mixed_texts(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the end id, and the number of characters they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.recode_pieces(docs.select("doc_id", "source", "text"), model).select(
        "doc_id", "source", "ids", F.size("ids").alias("n_tokens"), F.length("decoded").alias("n_chars")
    )


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the character count brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", drop_near_copies),
    ("secret scans", mask_secrets),
    ("source mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``, each stored before the next."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
