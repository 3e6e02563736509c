"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

Features are single words, pairs of neighbours and pairs with one word between them, each
counted once per text and hashed to ``FEATURE_BITS`` bits.  The weights are learned by
FTRL-proximal (McMahan et al., 2013): every coordinate has its own learning rate, and the L1
term keeps the weights of features that never mattered at exactly zero.  What is sent to the
tasks is the short list of weights that are left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.labelled import labelled_sample
from millrace.llm.tables import stored
from millrace.llm.text_arrays import LETTERS_ONLY, mix, text_bytes, text_slices, words_of
from millrace.llm.text_functions import text_column
from millrace.llm.token_store import binary_rows

FEATURE_BITS = 22
EPOCHS = 3
CHUNK_BYTES = 64 << 20  # of features that training holds at a time
RATE, SMOOTHING, L1, L2 = 1.0, 1.0, 3.0, 1.0


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, repeats included, and the row each belongs to."""
    words = words_of(LETTERS_ONLY[data], offsets)
    features, rows = [words.hash], [words.row]
    for gap, salt in ((1, 0x51), (2, 0x52)):
        left, right = slice(None, -gap), slice(gap, None)
        same = words.row[left] == words.row[right]
        pair = mix(words.hash[left] * np.uint64(3) + words.hash[right] + np.uint64(salt))
        features.append(pair[same])
        rows.append(words.row[left][same])
    return (np.concatenate(features) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(rows)


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        feature, row = word_features(*text_bytes(part.column("text")))
        both = np.unique(row << FEATURE_BITS | feature)
        at = np.searchsorted(both, np.arange(part.num_rows + 1) << FEATURE_BITS)
        features = binary_rows((both & (1 << FEATURE_BITS) - 1).astype("<i4"), at)
        yield pa.RecordBatch.from_arrays([features, part.column("label")], names=["features", "label"])


class SparseWeights:
    """The non-zero weights, by ascending feature number, and the intercept."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, intercept: float):
        self.features, self.weights, self.intercept = features, weights, intercept

    def score(self, texts: pa.Array) -> pa.Array:
        """Probability of label 1 for each text; one without words gets the intercept's."""
        feature, row = word_features(*text_bytes(texts))
        weighted = np.zeros(1 << FEATURE_BITS, dtype=bool)
        weighted[self.features] = True
        hit = weighted[feature]
        both = np.unique(row[hit] << FEATURE_BITS | feature[hit])
        value = self.weights[np.searchsorted(self.features, both & (1 << FEATURE_BITS) - 1)]
        total = self.intercept + np.bincount(both >> FEATURE_BITS, weights=value, minlength=len(texts))
        return pa.array(1 / (1 + np.exp(-np.clip(total, -50, 50))))

    def of(self, text: Column) -> Column:
        return text_column(self.score, "double")(text)


def ftrl(examples: Callable[[], Iterable[tuple[np.ndarray, int]]], epochs: int = EPOCHS) -> SparseWeights:
    """Learn weights from the distinct features and the label of each example, in the order given.

    ``examples`` is called once for each epoch, so they need not all be in memory.
    """
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last coordinate is the intercept

    def weights(at: np.ndarray) -> np.ndarray:
        l1 = np.where(at == size, 0.0, L1)
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2)

    for _ in range(epochs):
        for features, label in examples():
            at = np.append(features, size)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -50, 50))) - label
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / RATE * w
            n[at] = grown
    used = np.flatnonzero(np.abs(z[:size]) > L1)
    return SparseWeights(used, weights(used), float(weights(np.array([size]))[0]))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> SparseWeights:
    """Learn from a bounded sample of ``labels`` (``doc_id``, ``toxic``) and the texts of ``docs``.

    Null and empty texts are examples without words; repeated documents count each time.  Without any
    label, every text gets a score of one half.  Features are stored and read again part by part in
    each epoch, so long texts don't fill the driver's memory.
    """
    sample = labelled_sample(docs, labels, "toxic")
    rows = stored(sample.mapInArrow(_distinct, "features binary, label int"), "toxic_features")
    parts = 1 + (rows.agg(F.sum(F.length("features"))).first()[0] or 0) // CHUNK_BYTES
    # the same order in every run, whatever order the tasks ended in
    place = F.xxhash64("features")
    in_order = (rows.repartitionById(parts, F.pmod(place, F.lit(parts)).cast("int"))
                .sortWithinPartitions(place, "features", "label"))

    def examples() -> Iterator[tuple[np.ndarray, int]]:
        for features, label in in_order.toLocalIterator():
            yield np.frombuffer(features, "<i4"), label

    return ftrl(examples)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    model = learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.of(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
