"""Run plain SQL over the raw Parquet tables with DuckDB and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("raw_customer", "raw_account", "raw_transactions", "raw_watchlist", "raw_rule", "case_outcomes", "raw_correction")


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def diff(df, sql: str, source_dir: str) -> tuple[list, list]:
    """Rows only in Spark and rows only in DuckDB (multisets), after a column-name check."""
    cols, drows = duck_rows(sql, source_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    s = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    d = Counter(tuple(_norm(v) for v in r) for r in drows)
    return list((s - d).elements()), list((d - s).elements())
