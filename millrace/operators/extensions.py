"""Extension points for user-written Python row functions, run through Arrow batches.

These are the slow path: a built-in expression always beats them.  They exist for logic a
user cannot express with Spark SQL functions, and every one of them keeps Spark's
partitioning: functions run inside tasks on Arrow record batches (``mapInPandas``,
``pandas_udf``, ``applyInPandas``), never on the driver.

* ``map_rows``      one row in, one row out.
* ``filter_rows``   a user predicate as a boolean column.
* ``flat_map_rows`` one row in, any number of rows out.
* ``reduce_by_key`` folds each key's values with an associative, commutative function:
  once inside every task (map-side combine), once more per key after the shuffle.
* ``reduce_groups`` hands a function all rows of one key; the caller should project the
  group to the columns the function needs so that a hot key stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructType

# Keys that a task folds side by side.
FOLDED_KEYS = 200_000


def _schema(df: DataFrame, schema: StructType | str) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return df.sparkSession.createDataFrame([], schema).schema


def _records(pdf: pd.DataFrame) -> list[dict[str, Any]]:
    return pdf.to_dict("records")


def map_rows(df: DataFrame, fn: Callable[[dict], dict], schema: StructType | str) -> DataFrame:
    out_schema = _schema(df, schema)
    names = out_schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [fn(r) for r in _records(pdf)]
            yield pd.DataFrame(rows, columns=names)

    return df.mapInPandas(run, out_schema)


def filter_rows(df: DataFrame, fn: Callable[..., bool], *cols: str) -> DataFrame:
    @F.pandas_udf(BooleanType())
    def keep(*series: pd.Series) -> pd.Series:
        return pd.Series([bool(fn(*vals)) for vals in zip(*series)], dtype=bool)

    return df.where(keep(*[F.col(c) for c in cols]))


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Sequence[dict]], schema: StructType | str) -> DataFrame:
    out_schema = _schema(df, schema)
    names = out_schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [o for r in _records(pdf) for o in fn(r)]
            yield pd.DataFrame(rows, columns=names)

    return df.mapInPandas(run, out_schema)


def reduce_by_key(df: DataFrame, key: str, value: str, fn: Callable[[Any, Any], Any],
                  value_type: str) -> DataFrame:
    """``[key, value]`` with each key's values folded by ``fn`` (associative, commutative).

    Keys keep their type; null and NaN are keys like any other.

    Each task first folds equal keys of its partition, passing values on whenever it holds
    ``FOLDED_KEYS`` keys, so the shuffle moves few rows of a frequent key.  After it, rows come
    sorted by key and each task folds one key after the other.  Neither step holds more than a
    bounded number of keys.
    """
    kv = df.select(key, value)
    schema = _schema(df, f"`{key}` {dict(kv.dtypes)[key]}, `{value}` {value_type}")
    types = to_arrow_schema(schema)

    def rows(acc: dict[Any, Any]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(acc.keys()), types.field(0).type), pa.array(list(acc.values()), types.field(1).type)], schema=types)

    def fold(most_keys: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        not_a_number = float("nan")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            acc: dict[Any, Any] = {}
            for batch in batches:
                for k, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pandas()):
                    if k != k:
                        k = not_a_number  # a dictionary finds NaN only if it is the same object
                    if k in acc:
                        acc[k] = fn(acc[k], v)
                        continue
                    if len(acc) >= most_keys:
                        # keep the newest key: in sorted rows, only that one can go on
                        newest = acc.popitem()
                        if acc:
                            yield rows(acc)
                        acc = dict([newest])
                    acc[k] = v
            if acc:
                yield rows(acc)
        return run

    partial = kv.mapInArrow(fold(FOLDED_KEYS), schema)
    return partial.repartition(key).sortWithinPartitions(key).mapInArrow(fold(FOLDED_KEYS), schema)


def reduce_groups(df: DataFrame, key: str | Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: StructType | str) -> DataFrame:
    """Call ``fn`` once per key with all of that key's rows, like ``applyInPandas``.

    Rows are hash-partitioned and sorted by key, and each task walks its sorted Arrow
    batches, handing every complete key group to ``fn``; the rows of the batch's last key
    wait for the next batch, since that key may continue there.  This keeps one group in
    memory at a time, as ``applyInPandas`` does, without a separate Arrow round trip per
    key.  Null keys form one group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    out_schema = _schema(df, schema)
    names = out_schema.fieldNames()

    def same_key(pdf: pd.DataFrame, values: tuple) -> pd.Series:
        mask = pd.Series(True, index=pdf.index)
        for k, v in zip(keys, values):
            col = pdf[k]
            mask &= col.isna() if pd.isna(v) else (col == v)
        return mask

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []  # pieces of the group that may go on, joined only once
        for pdf in batches:
            if pdf.empty:
                continue
            outs = []
            if waiting:
                goes_on = same_key(pdf, tuple(waiting[-1].iloc[-1][k] for k in keys))
                if goes_on.any():
                    waiting.append(pdf[goes_on])
                if goes_on.all():
                    continue
                outs.append(fn(pd.concat(waiting, ignore_index=True)))
                pdf = pdf[~goes_on]
            tail = same_key(pdf, tuple(pdf.iloc[-1][k] for k in keys))
            waiting = [pdf[tail]]
            outs += [fn(g) for _, g in pdf[~tail].groupby(keys, sort=False, dropna=False)]
            if outs:
                yield pd.concat(outs, ignore_index=True)[names]
        if waiting:
            yield fn(pd.concat(waiting, ignore_index=True))[names]

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, out_schema)
