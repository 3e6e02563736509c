"""Erasure of devices whose users asked for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.device import normalized_id
from millrace.operators.erasure import erase_rows


def erase_devices(spark: SparkSession, device_files: str, key_ending: str) -> DataFrame:
    """Erase every device whose normalized id ends in ``key_ending`` from the daily device files.

    Ids that differ only in case or padding are one device.  Returns, per ``data_date``, the rows
    and files there were, the rows erased and the files that held them.
    """
    return erase_rows(spark, device_files, normalized_id("device_id").endswith(key_ending), "data_date")
