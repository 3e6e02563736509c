"""Quality rules: fixed limits on length and repetition, then robust multivariate outliers.

Texts that pass the fixed limits are described by four transformed statistics: word length and
the shares of symbols, capitals and punctuation.  For every language and source the centre and
covariance of the most concentrated part of its texts are estimated (minimum covariance
determinant, Rousseeuw and Van Driessen 1999): from a start at medians and quartile ranges,
each step keeps the ``SUBSET`` share of texts nearest to the centre and estimates again.
Texts too far from the centre by Mahalanobis distance are rejected.  The same is estimated for every
language, and the fewer texts a source has, the more the distance from its language counts.  All texts take part; each
step sums moments in every task first, so one source may hold most of the rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.tables import small_side, stored
from millrace.llm.text_counts import text_counts
from millrace.llm.text_functions import text_column

SUBSET = 0.75
STEPS = 4
# With this many texts, a source's own estimates count as much as those of its language.
EVEN_TEXTS = 200
# Estimates of a language with about this many texts or fewer are uncertain and judge mildly.
FEW_TEXTS = 30
# Plain prose stays below 10, tables and texts littered with symbols start above 11.
FARTHEST = 10.5
# Least standard deviation of each statistic, so that a group of equal texts keeps a width.
LEAST_WIDTH = (0.01, 0.02, 0.02, 0.02)

# Estimates are made from texts with this many words.
LEAST_WORDS = 50

FEATURES = ("x0", "x1", "x2", "x3")
# (row, column) of a lower triangle, row by row
PAIRS = tuple((i, j) for i in range(len(FEATURES)) for j in range(i + 1))
# median of the chi-squared distribution with one degree of freedom per statistic
CHI_SQUARED_MEDIAN = 3.3567

_BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _describe(texts: pa.Array) -> pa.Array:
    c = text_counts(texts)
    letters = np.maximum(c["word_chars"], 1)
    shares = [np.arcsin(np.sqrt(np.minimum(c[k] / letters, 1))) for k in ("n_symbols", "n_upper", "n_marks")]
    x = [np.log(letters / np.maximum(c["n_words"], 1)), *shares]
    return pa.StructArray.from_arrays([pa.array(v) for v in [*(c[k] for k in _BASE), *x]], names=[*_BASE, *FEATURES])


describe_text = text_column(_describe, "struct<" + ",".join([f"{k}:long" for k in _BASE]
                                                            + [f"{x}:double" for x in FEATURES]) + ">")


def fails_limits(least_words: int = LEAST_WORDS) -> Column:
    """Under ``least_words`` words, or more than half of the words in repeated three-word runs."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _distance(of: str = "") -> Column:
    """Squared Mahalanobis distance of a row's statistics from its group's centre.

    ``l00`` to ``l33`` are the Cholesky factor of the covariance, so this is the squared length
    of the solution of ``l y = x - m``.
    """
    y: list[Column] = []
    for i in range(len(FEATURES)):
        rest = F.col(f"x{i}") - F.col(f"{of}m{i}")
        for j in range(i):
            rest -= F.col(f"{of}l{i}{j}") * y[j]
        y.append(rest / F.col(f"{of}l{i}{i}"))
    return sum((v * v for v in y[1:]), y[0] * y[0])


def _estimates(moments: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of each group from its count, sums and sums of products."""
    mean = [F.col(f"s{i}") / F.col("n") for i in range(len(FEATURES))]
    for i, j in PAIRS:
        left = F.col(f"q{i}{j}") / F.col("n") - mean[i] * mean[j]
        for k in range(j):
            left -= F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        value = F.sqrt(F.greatest(left, F.lit(0.0)) + LEAST_WIDTH[i] ** 2) if i == j else left / F.col(f"l{j}{j}")
        moments = moments.withColumn(f"l{i}{j}", value)
    return moments.select("pool", *[(F.col(f"m{i}") + mean[i]).alias(f"m{i}") for i in range(len(FEATURES))],
                          *[f"l{i}{j}" for i, j in PAIRS])


def _first_centres(rows: DataFrame) -> DataFrame:
    quartiles = [F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(x)
                 for x in FEATURES]
    found = rows.groupBy("pool").agg(*quartiles)
    width = [F.greatest((F.col(x)[2] - F.col(x)[0]) / 1.349, F.lit(w)) for x, w in zip(FEATURES, LEAST_WIDTH)]
    return found.select("pool", *[F.col(x)[1].alias(f"m{i}") for i, x in enumerate(FEATURES)],
                        *[(width[i] if i == j else F.lit(0.0)).alias(f"l{i}{j}") for i, j in PAIRS])


def _concentrated(rows: DataFrame, centres: DataFrame) -> DataFrame:
    """One step: keep the nearest texts of each group and estimate from them."""
    far = rows.join(small_side(centres), "pool").withColumn("d", _distance())
    limit = stored(far.groupBy("pool").agg(F.percentile_approx("d", F.lit(SUBSET), 1000).alias("limit")), "mcd_limits")
    kept = far.join(small_side(limit), "pool").where("d <= limit")
    shifted = [F.col(f"x{i}") - F.col(f"m{i}") for i in range(len(FEATURES))]
    moments = kept.groupBy("pool").agg(
        F.count(F.lit(1)).alias("n"), *[F.first(f"m{i}").alias(f"m{i}") for i in range(len(FEATURES))],
        *[F.sum(x).alias(f"s{i}") for i, x in enumerate(shifted)],
        *[F.sum(shifted[i] * shifted[j]).alias(f"q{i}{j}") for i, j in PAIRS])
    return _estimates(moments)


def fit_outlier_rule(described: DataFrame) -> DataFrame:
    """Estimates for every ``lang`` and ``source`` of stored rows with the text statistics.

    Returns ``[of_lang, of_source, share, own, common]``, one row per pair: the estimates of the
    source and of its language, and the share of the source's own.  Their ``width`` scales squared
    distances so that their median is that of normal data.  Languages are never mixed.
    """
    usable = described.where(~fails_limits())
    lang, source = (F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in ("lang", "source"))
    pool, whole = F.xxhash64(F.lit("source"), lang, source), F.xxhash64(F.lit("language"), lang)
    sizes = usable.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    groups = sizes.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), pool.alias("pool"),
                          whole.alias("whole"), (F.col("n") / (F.col("n") + EVEN_TEXTS)).alias("share"),
                          F.sum("n").over(Window.partitionBy("lang")).alias("n_lang"))
    rows = stored(usable.select(F.explode(F.array(pool, whole)).alias("pool"), *FEATURES), "mcd_rows")
    centres = stored(_first_centres(rows), "mcd_centres")
    for _ in range(STEPS):
        centres = stored(_concentrated(rows, centres), "mcd_centres")
    middle = (rows.join(small_side(centres), "pool").groupBy("pool")
              .agg(F.percentile_approx(_distance(), F.lit(0.5), 1000).alias("middle")))
    found = stored(centres.join(middle, "pool").withColumn(
        "width", F.greatest(F.col("middle") / CHI_SQUARED_MEDIAN, F.lit(1.0))).drop("middle"), "mcd_estimates")
    estimates = F.struct(*[c for c in found.columns if c != "pool"])
    mild = F.col("common.width") * (1 + (FEW_TEXTS / F.col("n_lang")) ** 2)
    return stored(groups.join(found.select("pool", estimates.alias("own")), "pool")
                  .join(found.select(F.col("pool").alias("whole"), estimates.alias("common")), "whole")
                  .withColumn("common", F.col("common").withField("width", mild))
                  .select("of_lang", "of_source", "share", "own", "common"), "mcd_rule")


def judge(described: DataFrame, rule: DataFrame, farthest: float = FARTHEST, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to rows with the text statistics.

    The statistics of a text vary with the root of its length, so those of texts shorter than the
    estimates were made from are judged by that much more mildly.
    """
    mildness = F.sqrt(F.least(F.col("n_words") / LEAST_WORDS, F.lit(1.0)))
    near = F.col("distance") <= farthest
    own, common = (_distance(f"{of}.") / F.col(f"{of}.width") for of in ("own", "common"))
    return (described.join(small_side(rule), F.col("lang").eqNullSafe(F.col("of_lang"))
                           & F.col("source").eqNullSafe(F.col("of_source")), "left")
            .withColumn("base_failed", fails_limits(least_words))
            .withColumn("distance", mildness * F.sqrt(F.col("share") * own + (1 - F.col("share")) * common))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(near, F.lit(True)))
            .drop(*rule.columns))


def keep_by_quality(docs: DataFrame, farthest: float = FARTHEST, least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows of ``docs`` (``text``, ``lang``, ``source``, any others) that pass all rules.

    A null text has no words and fails if ``least_words`` is 1 or more.  A null language or source is a group of its own.
    Repeated rows are judged alike.
    """
    described = docs.select("lang", "source", describe_text("text").alias("d")).select("lang", "source", "d.*")
    rule = fit_outlier_rule(stored(described, "text_statistics"))
    rows = docs.select(F.struct("*").alias("row"), "lang", "source", describe_text("text").alias("d"))
    return judge(rows.select("row", "lang", "source", "d.*"), rule, farthest, least_words).where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, fixed limits and the outlier verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    described = stored(docs.select("doc_id", "lang", "source", describe_text("text").alias("d"))
                       .select("doc_id", "lang", "source", "d.*"), "text_statistics")
    return judge(described, fit_outlier_rule(described)).select("doc_id", *_BASE, "base_failed", "kept", "distance")
