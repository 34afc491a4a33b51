"""Toxicity of whole texts by a linear classifier over character n-grams.

Features are the n-grams a text holds.  Each is scaled by its naive Bayes log-count
ratio (how much likelier toxic training texts hold it), and a logistic regression
weighs the scaled features.  Training uses a bounded sample of labelled texts, whose
n-grams are counted where the texts are; only the features that each text holds are
gathered for the regression.  Scoring covers every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.common import add_columns, map_batches, stored

#: Labelled texts used for training at most, chosen by a hash of their key.
TRAINING_ROWS = 8_000
#: N-grams kept as features.
FEATURES = 4_000
#: N-grams counted at once.
COUNTED = 1 << 21
_MIX = np.uint64(0x9E3779B97F4A7C15)


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashes of all 5- to 8-byte sequences of the lower-cased text, one array per length.

    White space counts as one kind of space, and the text's ends as spaces, so that
    sequences can tell where words start and stop."""
    data = np.maximum(np.frombuffer(f" {text.lower()} ".encode(), np.uint8), 32).astype(np.uint64)
    if len(data) < 8:
        data = np.concatenate([data, np.full(8 - len(data), 32, np.uint64)])
    two = data[:-1] | data[1:] << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    for size in (5, 6, 7, 8):
        shift = np.uint64(8 * (size - 4))
        yield (four[: len(data) - size + 1] | four[size - 4 :] << shift) * _MIX + np.uint64(size)


@dataclass
class Classifier:
    """Feature n-grams (sorted hashes), their weights and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        # A table by leading bits, sparse enough to turn away most n-grams at once.
        bits = max(16, len(self.grams).bit_length() + 4)
        self.shift = np.uint64(64 - bits)
        self.table = np.zeros(1 << bits, bool)
        self.table[self.grams >> self.shift] = True

    def present(self, text: str) -> np.ndarray:
        """Indexes of the features that ``text`` holds."""
        near = np.concatenate([g[self.table[g >> self.shift]] for g in ngrams(text)])
        if not len(self.grams) or not len(near):
            return np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.grams, near), len(self.grams) - 1)
        return np.unique(at[self.grams[at] == near])

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-(self.bias + self.weights[self.present(text)].sum()))))


def count_grams(batches: Iterator[pa.RecordBatch], table: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """How many of the texts in the first column hold each n-gram, in parts to be summed.

    ``table`` says by an n-gram's leading bits whether it matters."""
    shift = np.uint64(64 - (len(table).bit_length() - 1)) if table is not None else None

    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n.astype(np.int64))], names=["gram", "n"])

    held: list[np.ndarray] = []
    for batch in batches:
        for text in batch.column(0).to_pylist():
            held.append(np.unique(np.concatenate([g if table is None else g[table[g >> shift]] for g in ngrams(text)])))
            if sum(map(len, held)) >= COUNTED or len(held) >= 1000:
                yield summed(held)
                held = []
    if held:
        yield summed(held)


def fit(scaled: np.ndarray, y: np.ndarray, penalty: float = 0.3, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression of the labels ``y``; the last column is the intercept's."""
    # Accelerated gradient descent on the penalised log-likelihood.
    probe = np.ones(scaled.shape[1], np.float32)
    for _ in range(20):
        probe = scaled.T @ (scaled @ (probe / np.linalg.norm(probe)))
    rate = 1 / (np.linalg.norm(probe) / 4 * 1.05 + penalty)
    ridge = np.full(scaled.shape[1], penalty)
    ridge[-1] = 0
    now = ahead = np.zeros(scaled.shape[1])
    for step in range(steps):
        miss = 1 / (1 + np.exp(-(scaled @ ahead.astype(np.float32)).astype(float))) - y
        then, now = now, ahead - rate * (scaled.T @ miss.astype(np.float32) + ridge * ahead)
        ahead = now + step / (step + 3) * (now - then)
    return now


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Classifier:
    """A classifier from ``labels`` (``key`` and a 0/1 ``label``) of rows in ``docs``.

    At most ``TRAINING_ROWS`` labelled rows are used, the same ones in every run; rows
with a null key, label or text are left out.  With no rows, or one label only, every
    text scores that label's share (0 for no rows)."""
    chosen = (
        labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("label"))
        .where("k is not null and label in (0, 1)")
        .orderBy(F.xxhash64("k"), "k", "label")
        .limit(TRAINING_ROWS)
    )
    # The chosen labels are few by construction, so they travel to the texts.
    texts = docs.select(F.col(key).alias("k"), F.col(text).alias("text")).where("text is not null")
    sample = stored(texts.join(F.broadcast(chosen), "k").select("k", "text", "label"), "training")

    sizes = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    positive, negative = sizes.get(1, 0), sizes.get(0, 0)
    if not positive or not negative:
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), 30.0 if positive else -30.0)

    toxic = map_batches(sample.where("label = 1").select("text"), count_grams, "gram long, n long")
    held = stored(toxic.groupBy("gram").agg(F.sum("n").alias("held")).where(F.col("held") >= min(3, positive)), "toxic-grams")
    # Clean texts count only n-grams that may be among these; the table has 16 MB at most.
    bits = min(24, max(16, held.count().bit_length() + 4))
    table = np.zeros(1 << bits, bool)
    table[held.select(F.shiftrightunsigned("gram", 64 - bits).cast("int").alias("at")).distinct().toArrow()["at"].to_numpy()] = True
    clean = map_batches(sample.where("label = 0").select("text"), lambda batches: count_grams(batches, table), "gram long, n long")
    both = held.join(clean.groupBy("gram").agg(F.sum("n").alias("clean")), "gram", "left").withColumn("clean", F.coalesce("clean", F.lit(0)))
    log_ratio = F.log((F.col("held") + 1) / (positive + 2)) - F.log((F.col("clean") + 1) / (negative + 2))
    telling = F.abs(log_ratio) * F.sqrt(F.col("held") + F.col("clean") * positive / negative)
    best = both.select("gram", log_ratio.alias("ratio"), telling.alias("telling")).orderBy(F.desc("telling"), F.col("gram") < 0, "gram").limit(FEATURES).toArrow()
    grams = best["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    model, ratio = Classifier(grams[order], np.zeros(len(order)), 0.0), best["ratio"].to_numpy()[order]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            present = [model.present(t).astype(np.int32) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(present, pa.list_(pa.int32()))], names=["label", "present"])

    rows = map_batches(sample.select("text", "label"), features, "label int, present array<int>").toArrow()
    scaled = np.zeros((len(rows), len(ratio) + 1), np.float32)
    scaled[:, -1] = 1
    for i, present in enumerate(rows["present"]):
        at = present.values.to_numpy()
        scaled[i, at] = ratio[at]
    weights = fit(scaled, rows["label"].to_numpy().astype(float))
    return Classifier(model.grams, weights[:-1] * ratio, float(weights[-1]))


def add_scores(docs: DataFrame, model: Classifier, text: str = "text", score: str = "score") -> DataFrame:
    """Adds ``score``, from 0 to 1, for every whole text; null counts as empty."""
    at = docs.columns.index(text)

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([model.score(t or "") for t in batch.column(at).to_pylist()], pa.float64())]

    return add_columns(docs, make, f"`{score}` double")
