"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import os
from collections import Counter

import duckdb

TABLES = ("lots", "payloads", "file_events", "report_files", "return_requests", "cancel_refs",
          "lot_ledger")


def norm(value):
    """A comparable form of a cell: numbers as exact decimals, lists as tuples."""
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, (int, decimal.Decimal)):
        return decimal.Decimal(value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df) -> Counter:
    cols = df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def duckdb_rows(tables_dir: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    index = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in index) for r in rows)
