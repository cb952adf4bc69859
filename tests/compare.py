"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SQL_DIR = Path(__file__).resolve().parent.parent / "restock" / "plans"

TABLES = (
    "skus", "parties", "substitutes", "maker_priorities", "campaigns", "branches", "demand_runs", "demand",
    "offers", "lots", "matrices", "inbox", "snapshots", "placed_lines", "order_requests",
)


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(round(v, 6))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def duckdb_rows(folder: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def spark_rows(df: DataFrame) -> Counter:
    out = Counter()
    for r in df.collect():
        out[tuple(_norm(v.asDict(recursive=True) if hasattr(v, "asDict") else v) for v in r)] += 1
    return out


def diff(spark_df: DataFrame, folder: str, sql: str) -> tuple[Counter, Counter]:
    """Rows only Spark returned, and rows only DuckDB returned."""
    s = spark_rows(spark_df)
    d = duckdb_rows(folder, sql, spark_df.columns)
    return s - d, d - s
