"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["messages", "api_responses", "profiles", "minute_insights", "app_messages"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    return cols, [tuple(_norm_duck(v) for v in r) for r in rows]


def _norm_duck(v):
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "timestamp") and hasattr(v, "tzinfo"):
        if v.tzinfo is None:
            import datetime as dt

            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(round(v.timestamp() * 1_000_000)))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f"`{f.name}`").cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    ts_cols = {
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))
    }
    rows = []
    for r in df.select(*cols).collect():
        rows.append(
            tuple(
                ("ts", v) if (name in ts_cols and v is not None) else _norm_spark(v)
                for name, v in zip(df.columns, r)
            )
        )
    return df.columns, rows


def _norm_spark(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v
    return v


def _sort_key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) and math.isnan(fb):
            return True
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(df: DataFrame, data_dir: str, sql: str, ordered: bool = False) -> int:
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(data_dir, sql)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    if not ordered:
        srows = sorted(srows, key=_sort_key)
        drows = sorted(drows, key=_sort_key)
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} duckdb {len(drows)}"
    for i, (a, b) in enumerate(zip(srows, drows)):
        assert len(a) == len(b)
        for c, x, y in zip(scols, a, b):
            assert _same(x, y), f"row {i} column {c}: spark {x!r} duckdb {y!r}\nspark {a}\nduckdb {b}"
    return len(srows)
