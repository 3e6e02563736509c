"""Fields of JSON objects: which names and types occur, and a typed column for each common one.

A field's path is its name, after the path of the object that holds it and a dot.  Lists are not
opened.  Numbers stay as they are written until a column needs their value, so nothing is rounded.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from millrace.session import checkpointed

PATHS_IN_MEMORY = 100_000
COLUMN_TYPES = {"boolean": BooleanType(), "integer": LongType(), "decimal": DoubleType(), "text": StringType(),
                "list": StringType(), "object": StringType()}


class Number(NamedTuple):
    """A number as written."""

    text: str
    whole: bool


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def json_object(line: str | None) -> dict | None:
    """The object that is all of ``line``, or None.  Of repeated names the last value counts."""
    try:
        value = json.loads(line or "", parse_int=lambda t: Number(t, True), parse_float=lambda t: Number(t, False),
                           parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def value_type(value: Any) -> str:
    if isinstance(value, Number):
        return "integer" if value.whole else "decimal"
    return {type(None): "null", bool: "boolean", str: "text", list: "list", dict: "object"}[type(value)]


def fields(value: dict, inside: str = "") -> Iterator[tuple[str, Any]]:
    """Path and value of every field, objects before what they hold."""
    for name, v in value.items():
        yield inside + name, v
        if isinstance(v, dict):
            yield from fields(v, inside + name + ".")


def as_json(value: Any) -> str:
    """JSON text of a value, with numbers as they were written."""
    if isinstance(value, Number):
        return value.text
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{as_json(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(as_json, value)) + "]"
    return json.dumps(value)


def _storable(text: str) -> str:
    """Text with a replacement mark for halves of surrogate pairs, which UTF-8 cannot hold."""
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def field_types(lines: DataFrame, line: str = "line", common_share: float = 0.01) -> DataFrame:
    """``[path, type, lines, common]``: in how many lines each path has a value of each type.

    Lines that are not one JSON object are left out.  A path is ``common`` if at least
    ``common_share`` of the others have a value other than null there.
    """
    schema = "path string, type string, filled boolean, lines long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def batch_of() -> pa.RecordBatch:
            keys = list(found)
            columns = [[k[i] for k in keys] for i in range(3)] + [list(found.values())]
            kinds = (pa.string(), pa.string(), pa.bool_(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                              ["path", "type", "filled", "lines"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                value = json_object(text)
                if value is None:
                    continue
                seen = {(_storable(p), value_type(v)) for p, v in fields(value)}
                found.update((p, t, None) for p, t in seen)
                # per path whether any value is filled in, and one entry for the line itself
                found.update((p, None, True) for p in {p for p, t in seen if t != "null"})
                found[None, None, None] += 1
            if len(found) > PATHS_IN_MEMORY:
                yield batch_of()
                found.clear()
        yield batch_of()

    counts = checkpointed(lines.select(line).mapInArrow(count, schema).groupBy("path", "type", "filled")
                          .agg(F.sum("lines").alias("lines")))
    total = counts.where("path IS NULL").agg(F.sum("lines")).first()[0] or 0
    filled = counts.where("filled").select(F.col("path").alias("of"), (F.col("lines") >= common_share * total).alias("common"))
    return counts.where("type IS NOT NULL").join(filled, F.col("path") == F.col("of"), "left").select(
        "path", "type", "lines", F.coalesce("common", F.lit(False)).alias("common"))


def column_names(paths: list[str], taken: list[str]) -> dict[str, str]:
    """A column name for each path, different from others and from ``taken`` also in small letters."""
    names, used = {}, {t.lower() for t in taken}
    for path in sorted(paths):
        name, n = path, 2
        while name.lower() in used:
            name, n = f"{path}_{n}", n + 1
        used.add(name.lower())
        names[path] = name
    return names


def typed_fields(lines: DataFrame, columns: dict[str, tuple[str, str]], line: str = "line") -> DataFrame:
    """Add ``valid``, a column for each common path and ``other_fields`` to ``lines``.

    ``columns`` gives the name and type (of ``COLUMN_TYPES``) for each path.  Lists and objects are
    stored as JSON text.  ``other_fields`` is a JSON object of all fields without a column, by path,
    and of values that don't fit theirs; it is null if there are none.
    """
    added = [StructField("valid", BooleanType()), *[StructField(n, COLUMN_TYPES[t]) for n, t in columns.values()],
             StructField("other_fields", StringType())]
    schema, new = StructType([*lines.schema.fields, *added]), to_arrow_schema(StructType(added))

    def stored(value: Any, kind: str) -> Any:
        """The value for a column of type ``kind``, or None if it doesn't fit."""
        if kind in ("list", "object") and value_type(value) == kind:
            return as_json(value)
        if kind == "decimal" and isinstance(value, Number):
            number = float(value.text)
            return number if abs(number) < float("inf") else None
        if value_type(value) != kind:
            return None
        if kind == "integer":
            return int(value.text) if len(value.text) < 20 and -2**63 <= int(value.text) < 2**63 else None
        return _storable(value) if kind == "text" else value

    def row(text: str | None) -> dict:
        value = json_object(text)
        out, other = {"valid": value is not None}, {}
        for path, v in fields(value or {}):
            name, kind = columns.get(path, (None, None))
            fits = None if name is None or v is None else stored(v, kind)
            if fits is not None:
                out[name] = fits
            elif not (v is None and name) and not (isinstance(v, dict) and v):
                other[path] = v
        return out | ({"other_fields": as_json(other)} if other else {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row(text) for text in batch.column(batch.schema.get_field_index(line)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *[pa.array([r.get(f.name) for r in rows], f.type) for f in new]],
                names=schema.fieldNames())

    return lines.mapInArrow(run, schema)
