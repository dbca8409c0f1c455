"""Which members and JSON types records hold, and since when."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import utc_day
from .dedupe import one_row_per


class _Members(list):
    """Name and value of each member of a JSON object, repeated names included."""


TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "number",
    str: "string",
    _Members: "object",
    list: "array",
}


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def shape_of(record: bytes | None) -> list[str] | None:
    """Each type and path in a JSON record once, as ``integer $[].dob.age``.

    Null for a record that is null or not UTF-8 JSON, or that is nested too
    deep for Python's parser (thousands of levels).
    """
    if record is None:
        return None
    try:
        value = json.loads(
            record.decode("utf-8"),
            object_pairs_hook=_Members,
            parse_int=lambda _: 0,
            parse_float=lambda _: 0.0,
            parse_constant=_not_json,
        )
    except (ValueError, RecursionError):
        return None
    found, todo = set(), [("$", value)]
    while todo:
        path, value = todo.pop()
        found.add(f"{TYPES[type(value)]} {path}")
        if isinstance(value, _Members):
            todo += [(f"{path}.{name}", member) for name, member in value]
        elif isinstance(value, list):
            todo += [(f"{path}[]", element) for element in value]
    # Half of a surrogate pair, which JSON can write, is no character.
    return sorted(entry.encode("utf-8", "replace").decode() for entry in found)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _shapes(records: pd.Series) -> pd.Series:
    return records.map(shape_of)


def daily_structure(records: DataFrame, record_id: str, time: str, content: str) -> DataFrame:
    """Per UTC day, the distinct ``records`` that hold each path and type.

    Records are counted by their whole shape first.  Producers send few
    different shapes, so few rows are left to be split into paths.
    """
    shaped = records.select(
        record_id, utc_day(time).alias("day"), _shapes(F.col(content).cast("binary")).alias("shape")
    )
    shapes = one_row_per(shaped, [record_id]).groupBy("day", "shape").agg(F.count("*").alias("records"))
    entries = shapes.select("day", "records", F.explode("shape").alias("entry"))
    kind = F.substring_index("entry", " ", 1)
    path = F.substring("entry", F.length(kind) + 2, F.length("entry"))
    return entries.groupBy("day", path.alias("path"), kind.alias("type")).agg(F.sum("records").alias("records"))


def structure_changes(structure: DataFrame) -> DataFrame:
    """Add ``share``, of the source's JSON records of the day, and ``is_new``:
    whether the source had the path with this type on no earlier day.

    ``structure`` has the rows of :func:`daily_structure` and their ``source``.
    """
    whole = F.sum(F.when(F.col("path") == "$", F.col("records"))).over(Window.partitionBy("source", "day"))
    first = F.min("day").over(Window.partitionBy("source", "path", "type"))
    return structure.select(
        "source", "day", "path", "type", "records", (F.col("records") / whole).alias("share"), (F.col("day") == first).alias("is_new")
    )
