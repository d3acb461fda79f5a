"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["feeds", "balance_docs", "weather_records", "downloads", "lake_objects"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_rows: list[tuple], sql_rows: list[tuple]) -> tuple[list, list]:
    """Rows only on the Spark side and only on the SQL side, matching floats
    with a tolerance."""
    left, right = Counter(spark_rows), Counter(sql_rows)
    common = left & right
    left -= common
    right -= common
    only_l = list(left.elements())
    only_r = list(right.elements())
    unmatched_r = list(only_r)
    still_l = []
    for row in only_l:
        for i, other in enumerate(unmatched_r):
            if close(row, other):
                unmatched_r.pop(i)
                break
        else:
            still_l.append(row)
    return still_l, unmatched_r
