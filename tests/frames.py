"""Comparison of Spark results with DuckDB results and with expected rows."""

from __future__ import annotations

import math
import datetime as dt

import duckdb
from pyspark.sql import DataFrame

TABLES = ["order_messages", "bronze_orders", "silver_orders", "silver_batches"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def _key(row: tuple):
    return tuple((v is None, "" if v is None else (str(type(v)), round(v, 6) if isinstance(v, float) else v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]], ordered: bool = False) -> None:
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert a_cols == e_cols, f"columns differ: {a_cols} != {e_cols}"
    e_rows = [tuple(_norm(v) for v in r) for r in e_rows]
    assert len(a_rows) == len(e_rows), f"row counts differ: {len(a_rows)} != {len(e_rows)}"
    if not ordered:
        a_rows = sorted(a_rows, key=_key)
        e_rows = sorted(e_rows, key=_key)
    for i, (ra, re_) in enumerate(zip(a_rows, e_rows)):
        for j, (x, y) in enumerate(zip(ra, re_)):
            assert _close(x, y), f"row {i} column {a_cols[j]}: {x!r} != {y!r}\n{ra}\n{re_}"
