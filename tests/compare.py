"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("report_mentions", "safety_reports", "biologic_keywords")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if hasattr(v, "isoformat"):
        try:
            v = v.replace(tzinfo=None)
        except TypeError:
            pass
        return v.isoformat(sep=" ")
    if hasattr(v, "is_integer") or type(v).__name__ == "Decimal":
        return float(f"{float(v):.9g}")
    return v


def normalize_rows(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def diff(spark_df, con, sql: str, limit: int = 5):
    """Return (ok, message) comparing column names and row multisets."""
    rel = con.execute(sql)
    dcols = [d[0] for d in rel.description]
    drows = rel.fetchall()
    if list(spark_df.columns) != dcols:
        return False, f"columns differ: spark={spark_df.columns} sql={dcols}"
    a = normalize_rows(spark_rows(spark_df))
    b = normalize_rows(drows)
    if a == b:
        return True, f"{sum(a.values())} rows match"
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return False, f"spark={sum(a.values())} sql={sum(b.values())}; only spark {only_a}; only sql {only_b}"
