"""Quality scores from an additive model with pairwise interactions.

Every text is described by a dozen statistics, cut into bins.  The model is a sum of look-up
tables, one value per bin of a statistic and one per cell of a few pairs of statistics.  The
tables are learned by boosting in turns (Lou et al., "Intelligible models for classification
and regression", 2012, and "Accurate intelligible models with pairwise interactions", 2013):
round after round, each statistic adds a small tree of its own to its table, then each chosen
pair does the same.  Scoring adds up table entries for whole arrays of texts.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.labelled import labelled_sample
from millrace.llm.text_counts import text_counts
from millrace.llm.text_functions import text_column

BINS = 64
PAIR_BINS = 8
N_PAIRS = 6
ROUNDS = 150
RATE = 0.15
# added to the weight of every leaf, so that few texts move a table only a little
SHRINKAGE = 2.0

STATISTICS = ("log_words", "word_length", "symbols", "capitals", "marks", "digits", "repeated_lines", "repeated_words",
              "short_words", "doubled_words", "words_per_line")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text of an Arrow array; all zero for an empty one."""
    c = {k: v.astype(float) for k, v in text_counts(texts).items()}
    words, letters, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack([np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / letters, c["n_upper"] / letters,
                     c["n_marks"] / letters, c["n_digits"] / letters, c["n_dup_lines"] / lines,
                     c["n_repeat_words"] / words, c["n_short_words"] / words, c["n_doubled_words"] / words,
                     c["n_words"] / lines], axis=1)


def _leaf_values(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Step of each bin from a tree of at most four leaves over the bins in order."""
    def best_cut(low: int, high: int) -> int:
        g, h = np.cumsum(gradient[low:high]), np.cumsum(weight[low:high])
        gain = g ** 2 / (h + SHRINKAGE) + (g[-1] - g) ** 2 / (h[-1] - h + SHRINKAGE)
        return low + int(gain.argmax()) + 1

    middle = best_cut(0, len(gradient))
    cuts = {0, middle, len(gradient), best_cut(0, middle)}
    if middle < len(gradient):
        cuts.add(best_cut(middle, len(gradient)))
    edges = sorted(cuts)
    step = np.add.reduceat(gradient, edges[:-1]) / (np.add.reduceat(weight, edges[:-1]) + SHRINKAGE)
    return np.repeat(step, np.diff(edges))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of the best cut of a grid of cells into four quadrants."""
    g, h = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    parts = [(t, t[:, -1:] - t, t[-1:] - t, t[-1, -1] - t[:, -1:] - t[-1:] + t) for t in (g, h)]
    gain = sum(a ** 2 / (b + SHRINKAGE) for a, b in zip(*parts))
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    step = [a[i, j] / (b[i, j] + SHRINKAGE) for a, b in zip(*parts)]
    out = np.empty_like(gradient)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = step
    return float(gain[i, j] - g[-1, -1] ** 2 / (h[-1, -1] + SHRINKAGE)), out


class AdditiveModel:
    """Look-up tables for single statistics and pairs, learned from ``x`` and labels ``y``.

    Without any rows every text gets a probability of one half.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray):
        if not len(y):
            x, y = np.zeros((2, x.shape[1])), np.array([0.0, 1.0])
        levels = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(c, levels)) for c in x.T]
        self.coarse = [np.unique(np.quantile(c, np.linspace(0, 1, PAIR_BINS + 1)[1:-1])) for c in x.T]
        rate = (y.sum() + 1) / (len(y) + 2)
        self.intercept = float(np.log(rate / (1 - rate)))
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        bins, cells = self._bins(x, self.edges), self._bins(x, self.coarse)
        total = np.full(len(y), self.intercept)
        for _ in range(ROUNDS):
            for i, table in enumerate(self.tables):
                step = RATE * _leaf_values(*self._sums(total, y, bins[i], len(table)))
                table += step
                total += step[bins[i]]
        self._choose_pairs(total, y, cells)
        for _ in range(ROUNDS):
            for (i, j), table in self.pairs.items():
                cell = cells[i] * table.shape[1] + cells[j]
                g, h = self._sums(total, y, cell, table.size)
                step = RATE * _quadrants(g.reshape(table.shape), h.reshape(table.shape))[1]
                table += step
                total += step.ravel()[cell]

    @staticmethod
    def _bins(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T)]

    @staticmethod
    def _sums(total: np.ndarray, y: np.ndarray, bins: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Per bin: what the predictions miss, and how far they can still move."""
        p = 1 / (1 + np.exp(-total))
        return np.bincount(bins, y - p, n), np.bincount(bins, p * (1 - p), n)

    def _choose_pairs(self, total: np.ndarray, y: np.ndarray, cells: list[np.ndarray]) -> None:
        gains = []
        for i, j in combinations(range(len(cells)), 2):
            shape = len(self.coarse[i]) + 1, len(self.coarse[j]) + 1
            g, h = self._sums(total, y, cells[i] * shape[1] + cells[j], shape[0] * shape[1])
            gains.append((-_quadrants(g.reshape(shape), h.reshape(shape))[0], i, j, shape))
        self.pairs = {(i, j): np.zeros(shape) for _, i, j, shape in sorted(gains)[:N_PAIRS]}

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(x), self.intercept)
        for table, bins in zip(self.tables, self._bins(x, self.edges)):
            total += table[bins]
        cells = self._bins(x, self.coarse)
        for (i, j), table in self.pairs.items():
            total += table[cells[i], cells[j]]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.probability(text_statistics(texts)))

    def of(self, text: Column) -> Column:
        return text_column(self.score, "double")(text)


def _statistics_column(texts: pa.Array) -> pa.Array:
    x = text_statistics(texts)
    return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())


def learn_quality(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Learn from a bounded sample of ``labels`` (``doc_id``, ``quality``) and the texts of ``docs``."""
    sample = labelled_sample(docs, labels, "quality")
    rows = sample.select(text_column(_statistics_column, "array<double>")(F.col("text")).alias("x"), "label").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(STATISTICS))
    y = rows["label"].to_numpy(float)
    order = np.lexsort((*x.T, y))  # sums then come out the same in every run
    return AdditiveModel(x[order], y[order])


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.of(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
