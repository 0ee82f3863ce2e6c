"""Toxicity scores by logistic regression over hashed word sequences."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stages import written

#: Hashed features; the last one is the constant.
SLOTS = 1 << 20


def features(text: str | None) -> np.ndarray:
    """The slots of a text's words, their stems (the first six bytes), word
    pairs and pairs with a word between."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    h = np.fromiter((crc32(w.strip(b".,;:!?\"'()")) for w in words), np.uint64, len(words))
    stems = np.fromiter((crc32(w[:6]) for w in words), np.uint64, len(words)) + np.uint64(6)
    mixed = [h, stems, h[:-1] * np.uint64(0x9E3779B1) + h[1:], h[:-2] * np.uint64(0x85EBCA77) + h[2:] + np.uint64(1)]
    found = np.sort((np.concatenate(mixed) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
    found = found[np.append(True, found[1:] != found[:-1])] if len(found) else found
    return np.append(found[found < SLOTS - 1], SLOTS - 1)


def _probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


class _Learner:
    """Follow-the-regularised-leader with a learning rate for each coordinate."""

    def __init__(self, rate: float, l1: float, l2: float) -> None:
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros(SLOTS), np.zeros(SLOTS)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.z[at]
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / ((1 + np.sqrt(self.n[at])) / self.rate + self.l2)

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        gradient = _probability(w.sum()) - label
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.rate * w
        self.n[at] = n + gradient**2


def sampled(labels: DataFrame, id_column: str = "doc_id", max_rows: int = 20_000) -> DataFrame:
    """About ``max_rows`` of the labelled ids, an even sample by hash, as a
    written table: small enough to look up in the documents without moving them."""
    part = F.pmod(F.xxhash64(id_column), F.lit(max(1, labels.count())))
    return written(labels.where(part < max_rows))


def learn_weights(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic", epochs: int = 4, rate: float = 1.0, l1: float = 4.0, l2: float = 0.0) -> np.ndarray:
    """Weights of the hashed features, most of them 0.

    One learner reads all the rows, so give it a bounded sample of them. Rows
    without a label are skipped.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label")).where("label is not null")
    order = F.xxhash64("text", F.lit(7))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [(features(t.as_py()).astype(np.int32), y) for b in batches for t, y in zip(b.column("text"), b.column("label").to_pylist(), strict=True)]
        learner = _Learner(rate, l1, l2)
        for _ in range(epochs):
            for at, label in seen:
                learner.learn(at, label)
        w = learner.weights(slice(None))
        slots = np.flatnonzero(w)
        yield pa.record_batch([pa.array(slots), pa.array(w[slots])], ["slot", "weight"])

    found = rows.withColumn("order", order).repartition(1).sortWithinPartitions("order").drop("order").mapInArrow(fit, "slot long, weight double").toArrow()
    weights = np.zeros(SLOTS)
    weights[found["slot"].to_numpy()] = found["weight"].to_numpy()
    return weights


def score(docs: DataFrame, weights: np.ndarray, text_column: str = "text") -> DataFrame:
    """Adds ``score``, the probability that a document is toxic, over its whole
    text. Null and empty texts get that of a text without words. A column of
    this name is replaced."""
    slots = np.flatnonzero(weights)
    sparse = docs.sparkSession.sparkContext.broadcast((slots, weights[slots]))
    table: list[np.ndarray] = []

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        if not table:
            table.append(np.zeros(SLOTS))
            table[0][sparse.value[0]] = sparse.value[1]
        return pa.array([_probability(table[0][features(x.as_py())].sum()) for x in texts], pa.float64())

    return docs.withColumn("score", judge(text_column))
