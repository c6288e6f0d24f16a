"""Order-insensitive row comparison and DuckDB views over exported tables."""

from __future__ import annotations

from pathlib import Path

import duckdb

TABLES = ["raw_listings", "listing_pages", "run_events", "dashboard_requests", "catalog_partitions"]


def duck(tables_dir: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    from pyspark.sql import Row

    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> dict:
    """Rows as an order-insensitive multiset (floats rounded, time zones dropped)."""
    out: dict = {}
    for r in rows:
        key = tuple(_norm(x) for x in r)
        out[key] = out.get(key, 0) + 1
    return out
