"""Intermediate tables in the cluster's shared folder, and joins against lists of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace import session
from millrace.operators.joins import maybe_broadcast

BROADCAST_IDS = 2_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps start from the files, so a lost executor costs no earlier step again.
    """
    spark = df.sparkSession
    path = session.new_run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def only_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in ``ids``, a stored one-column table of distinct ids.

    Up to ``BROADCAST_IDS`` ids (16 MB of longs) are broadcast, so ``df`` stays where it is.
    """
    return df.join(small_side(ids), column, "left_semi")


def small_side(df: DataFrame) -> DataFrame:
    """A stored table as the smaller side of a join: broadcast up to ``BROADCAST_IDS`` rows and 256 MB."""
    return maybe_broadcast(df, BROADCAST_IDS)
