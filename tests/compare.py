"""Helpers that compare a Spark query with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as _dt
import decimal
from collections import Counter

import duckdb

TABLES = (
    "prior_report", "par", "payments_normal", "payments_hybrid", "old_payments_normal",
    "old_payments_hybrid", "cih", "cih_removal", "manual_reso", "manual_unreso", "bounces",
    "run_manifest",
)


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return f"{value:.2f}"
    if isinstance(value, _dt.datetime):
        return value.date().isoformat()
    if isinstance(value, _dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in records)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, rows_of(tuple(r) for r in df.collect())


def differences(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    return f"missing {sum((expected - actual).values())}: {missing}\nextra {sum((actual - expected).values())}: {extra}"
