"""Helpers to compare a DataFrame with the rows of a DuckDB query.

Used by the test suite and by anyone checking a job against a hand-written
SQL statement of what it should return. Rows are compared as multisets after
normalising timestamps to UTC microseconds and rounding floating point.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

from pyspark.sql import DataFrame

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

TABLE_NAMES = ("page_views", "user_clicks", "user_profiles", "text_lines", "play_events", "songs",
               "products", "shop_customers", "shop_orders", "payments", "stock_updates", "raw_records",
               "sale_orders", "sale_stock")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - _EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duckdb_rows(sql: str, base_dir: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    a, b = Counter(left), Counter(right)
    only_l = list((a - b).elements())[:limit]
    only_r = list((b - a).elements())[:limit]
    return f"left-only {sum((a - b).values())}: {only_l}\nright-only {sum((b - a).values())}: {only_r}"


def same_rows(left: list[tuple], right: list[tuple]) -> bool:
    return Counter(left) == Counter(right)
