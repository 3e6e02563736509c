"""Mix sources to target weights, in whole documents.

Every source gets a target number of words.  It first gives all its documents as often as
they fit completely (epochs).  The rest is a weighted sample without replacement after
Efraimidis and Spirakis (2006): each document draws an exponential key, divided by its
quality weight, and the smallest keys are taken until the words still missing are reached.

Where to stop is found without sorting a source.  The keys are mapped to whole numbers of
``KEY_BITS`` bits that keep their order, sizes are summed by source and leading bits, and the
running sums show in which range the target is reached; that range is split again until one
key is left.  Each step sums in every task first, so a source may hold most of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.tables import small_side, stored

KEY_BITS = 48
STEP_BITS = 12

WORD = r"[^\x20\x09-\x0D]+"
SIGN = r"[#*$%&|<>{}\\^~=]"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_text_weight(text: Column) -> Column:
    """Quality weight from 1 down to 0: one over one plus the signs like ``#`` or ``|`` per word."""
    signs = F.coalesce(F.regexp_count(text, F.lit(SIGN)), F.lit(0))
    return 1 / (1 + signs / F.greatest(word_count(text), F.lit(1)))


def sampling_key(weight: Column, *identity: Column) -> Column:
    """The exponential key of a document, as a whole number of ``KEY_BITS`` bits in the same order.

    The draw is a hash of ``identity``, so a second run takes the same documents.  What is stored
    is the logarithm of the key: keys from e**-40 to e**60, so any weight above 1e-24, stay apart.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit("source mix"), *identity), 12) + 0.5) / float(1 << 52)
    place = (F.log(-F.log(draw) / weight) + 40) / 100
    return F.floor(F.least(F.greatest(place, F.lit(0.0)), F.lit(1.0)) * float((1 << KEY_BITS) - 1)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], most_epochs: int) -> DataFrame:
    """``[source, source_size, target]`` from rows of ``source`` and ``size``.

    Sources in code point order, null last, take ``weights`` in turn and share the size of all
    documents by them.  No target exceeds ``most_epochs`` times the source's size; what is cut
    off is shared among the others, again by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # all windows here run over one row per source
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sources = sources.withColumns({"weight": turn, "most": F.col("source_size") * most_epochs})
    fuller_first = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    from_here = fuller_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = fuller_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / F.sum("weight").over(from_here))
    sources = sources.withColumn("level", level)
    fits = F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))
    shared = F.coalesce(F.max(fits).over(everything), F.lit(0.0)) * F.col("weight")
    return sources.select("source", "source_size", F.when(F.max(fits).over(everything).isNull(), F.col("most"))
                          .otherwise(F.least("most", shared)).cast("double").alias("target"))


def _last_keys(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``epochs`` and ``last_key``, up to which documents are in the fractional epoch."""
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    cuts = (targets.withColumn("epochs", epochs)
            .withColumn("missing", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
            .withColumn("range", F.lit(0).cast("long")))
    kept = ["source_size", "target", "epochs"]
    for bits_left in range(KEY_BITS - STEP_BITS, -1, -STEP_BITS):
        cuts = small_side(stored(cuts.select("source", *kept, "missing", "range"), "mix_ranges"))
        inside = sized.join(cuts, sized["source"].eqNullSafe(cuts["source"])
                            & (F.shiftright("key", bits_left + STEP_BITS) == F.col("range")))
        sums = (inside.groupBy(cuts["source"], F.shiftright("key", bits_left).alias("next"))
                .agg(F.sum("size").alias("size"), F.first("missing").alias("missing"),
                     *[F.first(c).alias(c) for c in kept]))
        # at most 4096 ranges of a source
        so_far = F.sum("size").over(Window.partitionBy("source").orderBy("next"))
        reached = sums.withColumn("so_far", so_far).where(F.col("so_far") >= F.col("missing"))
        cuts = (reached.groupBy("source").agg(F.min_by(F.struct("next", "so_far", "size", "missing", *kept), "next")
                                              .alias("x")).select("source", "x.*")
                .withColumn("missing", F.col("missing") - F.col("so_far") + F.col("size"))
                .withColumnRenamed("next", "range"))
    # the document that reaches the target is taken if that leaves the smaller gap
    over = F.col("size") - F.col("missing") < F.col("missing")
    return cuts.select("source", *kept, F.when(over, F.col("range")).otherwise(F.col("range") - 1).alias("last_key"))


def mix_sources(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), most_epochs: int = 3) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows of ``source``, ``size`` and ``key``.

    ``copies`` is how often the mix takes a document, from 0 to ``most_epochs``.  A null source
    is a source of its own.  Rows with equal keys in a source, such as a repeated row, are taken
    or left together.  Documents without words follow their source but add nothing.
    """
    # read again in every step, so sizes and keys are worked out once
    slim = stored(sized.select("source", "size", "key"), "mix_sizes")
    cuts = small_side(stored(_last_keys(slim, source_targets(slim, weights, most_epochs)), "mix_cuts"))
    one_more = (F.col("key") <= F.col("last_key")).cast("long")
    return (sized.join(cuts.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("copies", F.col("epochs") + one_more)
            .drop("of_source", "epochs", "last_key"))


def repeated_by_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_epochs: int = 3) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``source``, ``text``, any others) as often as the mix takes them."""
    sized = docs.select(F.struct("*").alias("row"), "source", word_count(F.col("text")).alias("size"),
                        sampling_key(plain_text_weight(F.col("text")), F.col("doc_id")).alias("key"))
    mixed = mix_sources(sized, weights, most_epochs).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 5, 2, 1 takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               sampling_key(plain_text_weight(F.col("text")), F.col("doc_id")).alias("key")),
                   "document_sizes")
    return mix_sources(sized).select("doc_id", "size", "source_size", "target",
                                     (F.col("copies") * F.col("size")).alias("taken"))
