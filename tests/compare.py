"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ["claims", "claim_arrivals", "members", "providers", "appeals", "denial_codes",
              "budget_lines", "actual_lines", "remittances", "budget_splits", "entry_types"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return float(f"{v:.9g}") if math.isfinite(v) else v
    if hasattr(v, "is_finite"):  # Decimal
        return float(f"{float(v):.9g}")
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in values)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    return (f"spark-only {sum(only_a.values())}: {list(only_a)[:limit]}\n"
            f"duckdb-only {sum(only_b.values())}: {list(only_b)[:limit]}")
