"""Compare a Spark result with the same question asked of DuckDB.

Rows are compared as multisets after a canonical form: doubles rounded,
maps sorted by key, timestamps as text.  Order is ignored.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["posts", "basket_lines", "retail_products", "retail_customers", "retail_orders",
          "spam_messages", "health_records", "route_edges", "route_plans",
          "sentence_vectors", "search_queries"]


def canon(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, dict):
        return tuple(sorted((canon(k, digits), canon(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, digits) for v in value)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return tuple(canon(v, digits) for v in value)
    return value


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], digits: int = 6) -> None:
    a = Counter(tuple(canon(v, digits) for v in row) for row in actual)
    e = Counter(tuple(canon(v, digits) for v in row) for row in expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{len(missing)} rows missing, {len(extra)} extra; "
        f"missing sample {list(missing)[:3]}, extra sample {list(extra)[:3]}")


def check_against_sql(df, data_dir: str, sql: str, digits: int = 6) -> None:
    """The Spark result equals the DuckDB result of ``sql`` over the same tables."""
    expected = duckdb_rows(data_dir, sql)
    actual = spark_rows(df)
    assert [f.name for f in df.schema.fields], "result has no columns"
    assert_same_rows(actual, expected, digits)
