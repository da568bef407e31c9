"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math

import duckdb

FEED_TABLES = (
    "airport_feed", "flight_feed", "passenger_en_feed", "passenger_fr_feed", "booking_feed", "seat_capacity_feed", "exchange_rate_feed",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the feed tables as views."""
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def as_bag(rows) -> list[tuple]:
    """Rows as a sorted list of tuples with floats rounded to 6 places."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(got, expected) -> None:
    g, e = as_bag(got), as_bag(expected)
    if g == e:
        return
    gs, es = set(g), set(e)
    missing = [r for r in e if r not in gs]
    extra = [r for r in g if r not in es]
    raise AssertionError(f"{len(g)} rows, expected {len(e)}; only expected: {missing[:3]} only got: {extra[:3]}")
