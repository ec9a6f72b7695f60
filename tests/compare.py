"""Helpers for tests: compare a Spark DataFrame with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("towns", "weather_stations", "airport_codes", "observations", "observation_updates",
          "customer", "supplier", "orders", "lineitem")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with every input table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_tuple"):  # Decimal
        return float(f"{float(v):.9g}")
    return v


def normalised_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def difference(spark_df, con, sql: str, limit: int = 5):
    """None when both give the same multiset of rows, else a short description."""
    a = normalised_rows(spark_rows(spark_df))
    b = normalised_rows(duck_rows(con, sql))
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
            f"only in spark: {only_a}; only in sql: {only_b}")
