"""Quality classifier: a factorisation machine over hashed words, structure statistics and numeric metadata.

The score of a text with features x is

    sigmoid(w0 + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j)

and the pairwise sum is taken in linear time as half of sum_f ((sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .tasks import annotate
from .words import Texts, slices

WORD_BITS = 16
WORDS = 1 << WORD_BITS
STATISTICS = ["symbols", "capitals", "digits", "exclamations", "line breaks", "word length", "long words",
              "distinct words", "followed by itself", "size", "empty"]


@dataclass
class Features:
    """Sparse rows: row i has the indices and values from bounds[i] to bounds[i + 1]."""

    bounds: np.ndarray
    index: np.ndarray
    value: np.ndarray

    def take(self, rows: np.ndarray) -> Features:
        sizes = np.diff(self.bounds)[rows]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.bounds[rows] - bounds[:-1], sizes) + np.arange(bounds[-1])
        return Features(bounds, self.index[at], self.value[at])


def features(texts: Texts, metadata: list[np.ndarray]) -> Features:
    """Word counts scaled to length 1, statistics between 0 and 1, and log-scaled metadata (a null is 0)."""
    n, data = len(texts), texts.data
    key, count = np.unique(texts.text_of_word.astype(np.int64) << WORD_BITS | (texts.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64),
                           return_counts=True)
    row = key >> WORD_BITS
    length = np.sqrt(np.bincount(row, count.astype(float) ** 2, n))
    size, words = np.maximum(np.diff(texts.bounds) - 1, 1), np.maximum(texts.n_words, 1)
    share = lambda marks, whole=size: texts.per_text(marks) / whole
    word_sizes = texts.spans[1] - texts.spans[0]
    same = np.concatenate([[False], (texts.hashes[1:] == texts.hashes[:-1]) & (texts.text_of_word[1:] == texts.text_of_word[:-1])]) if len(texts.hashes) else np.zeros(0, bool)
    by_word = lambda x: np.bincount(texts.text_of_word, x, n) / words
    statistics = [
        np.minimum(share(np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8)), words), 1), share((data >= 65) & (data <= 90)),
        share((data >= 48) & (data <= 57)), np.minimum(share(data == 33, words), 1), share(data == 10), np.minimum(by_word(word_sizes) / 16, 1),
        by_word(word_sizes > 16), np.bincount(row, minlength=n) / words, by_word(same), np.log1p(texts.n_words) / 16,
        texts.n_words == 0,
    ] + [np.log1p(np.clip(np.nan_to_num(m.astype(float)), 0, None)) / 16 for m in metadata]
    dense = np.stack(statistics, 1).astype(np.float32)
    rows = np.concatenate([row, np.repeat(np.arange(n), dense.shape[1])])
    order = np.argsort(rows, kind="stable")
    return Features(np.searchsorted(rows[order], np.arange(n + 1)),
                    np.concatenate([key & (WORDS - 1), np.tile(np.arange(dense.shape[1]) + WORDS, n)])[order].astype(np.int32),
                    np.concatenate([count / np.maximum(length, 1)[row], dense.ravel()])[order].astype(np.float32))


@dataclass
class Machine:
    """The model: a bias, a weight and a vector for each feature, and the names of its metadata columns."""

    bias: float
    weight: np.ndarray
    vectors: np.ndarray
    metadata: list[str]

    def scores(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.parts(x)[0], -30, 30)))

    def parts(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The raw score of each row, the scaled vectors of its features and their sum."""
        scaled = self.vectors[x.index] * x.value[:, None]
        total = np.add.reduceat(scaled, x.bounds[:-1])
        pairs = (total ** 2).sum(1) - np.add.reduceat((scaled ** 2).sum(1), x.bounds[:-1])
        return self.bias + np.add.reduceat(self.weight[x.index] * x.value, x.bounds[:-1]) + pairs / 2, scaled, total


def fit(x: Features, labels: np.ndarray, metadata: list[str], rank: int = 8, epochs: int = 12, rate: float = 0.1,
        decay: float = 1e-5, seed: int = 7) -> Machine:
    """Minimise the log loss by AdaGrad over small batches, both classes weighing the same."""
    random = np.random.default_rng(seed)
    n = WORDS + len(STATISTICS) + len(metadata)
    model = Machine(0.0, np.zeros(n, np.float32), random.normal(0, 0.02, (n, rank)).astype(np.float32), metadata)
    if not len(labels):
        return model
    seen_weight, seen_vectors, seen_bias = np.full(n, 1e-3, np.float32), np.full((n, rank), 1e-3, np.float32), 1e-3
    share = np.clip(labels.mean(), 0.01, 0.99)
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 64)):
            batch = x.take(rows)
            raw, scaled, total = model.parts(batch)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]) * importance[rows] / len(rows)
            spread = np.repeat(np.arange(len(rows)), np.diff(batch.bounds))
            step = (error[spread] * batch.value).astype(np.float32)
            index, inverse = np.unique(batch.index, return_inverse=True)
            slope = np.bincount(inverse, step).astype(np.float32) + decay * model.weight[index]
            bend = np.zeros((len(index), model.vectors.shape[1]), np.float32)
            np.add.at(bend, inverse, step[:, None] * (total[spread] - scaled))
            bend += decay * model.vectors[index]
            seen_weight[index] += slope ** 2
            seen_vectors[index] += bend ** 2
            seen_bias += error.sum() ** 2
            model.weight[index] -= rate * slope / np.sqrt(seen_weight[index])
            model.vectors[index] -= rate / 2 * bend / np.sqrt(seen_vectors[index])
            model.bias -= rate * error.sum() / np.sqrt(seen_bias)
    return model


def batch_features(batch: pa.RecordBatch, text: str, metadata: list[str]):
    """Features of the texts of a batch, slice by slice."""
    columns = [batch.column(c).cast("double").to_numpy(zero_copy_only=False) for c in metadata]
    for texts in slices(batch.column(text)):
        yield features(texts, [c[texts.rows] for c in columns])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          metadata: list[str] = (), sample: int = 8000) -> Machine:
    """Learn from a sample of labelled documents.

    ``sample`` bounds the labelled keys that are used: those with the smallest hashes.  Only they are read back to
    the driver, as features.  Labels other than 0 and 1 and null keys are ignored; without any label every text
    scores about one half.
    """
    metadata = list(metadata)
    chosen = (labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("_label"))
              .orderBy(F.xxhash64(key), key).limit(sample))

    def start():
        def run(batch):
            index, value = [], []
            for x in batch_features(batch, text, metadata):
                index += np.split(x.index, x.bounds[1:-1])
                value += np.split(x.value, x.bounds[1:-1])
            return index, value
        return run

    joined = docs.select(key, text, *metadata).join(F.broadcast(chosen), key)
    rows = annotate(joined, ["_label", key], "index array<int>, value array<float>", start, [text, *metadata]).toArrow()
    rows = rows.sort_by([(key, "ascending")])
    index, value = (rows.column(c).combine_chunks() for c in ("index", "value"))
    sizes = index.value_lengths().to_numpy(zero_copy_only=False)
    x = Features(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), index.flatten().to_numpy(), value.flatten().to_numpy())
    return fit(x, rows.column("_label").to_numpy().astype(float), metadata)


def score(docs: DataFrame, model: Machine, keep: list[str], text: str = "text", into: str = "score") -> DataFrame:
    """The columns ``keep`` of every document and its score between 0 and 1; null and empty texts score too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        machine = shared.value
        return lambda batch: [np.concatenate([machine.scores(x) for x in batch_features(batch, text, machine.metadata)]).astype(float)]

    return annotate(docs, keep, f"`{into}` double", start, [text, *model.metadata])


def fold(key: str, folds: int) -> Column:
    """A fold from 0 to folds - 1 for each key, by the checksum of its text; a null key counts as an empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Score the quality of every document, learning from three quarters of the labels."""
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    model = train(docs, labels.filter(fold("doc_id", 4) != 2), metadata=["n_chars"])
    return score(docs, model, ["doc_id"]).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
