"""Columns computed from whole texts by numpy code on Arrow arrays."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.llm.text_arrays import text_slices


def text_column(compute: Callable[[pa.Array], pa.Array], returns: str) -> Callable[[Column], Column]:
    """A column function from a function of a slice of texts, called slice by slice.

    It is declared non-deterministic, although it isn't, so that the optimizer never copies it
    into a pushed-down filter: every text is then read once and needs one worker.
    """
    def whole(texts: pa.Array) -> pa.Array:
        slices = text_slices([pa.RecordBatch.from_arrays([texts], names=["text"])])
        parts = [compute(part.column("text")) for part in slices]
        return pa.concat_arrays(parts or [compute(texts)])

    # the annotations tell Spark that whole Arrow arrays go in and out
    whole.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return lambda column: F.arrow_udf(whole, returns).asNondeterministic()(column)
