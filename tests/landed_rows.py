"""Build small landed-bar tables for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas

FETCHED = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def landed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (ticker, date, open, high, low, close, volume[, adj_close[, run_id[, fetched_at]]]).

    ``adj_close`` defaults to ``close`` (no adjustment), ``run_id`` to 1.
    """
    full = []
    for row in rows:
        ticker, date, o, h, lo, c, v = row[:7]
        adj = row[7] if len(row) > 7 else c
        run_id = row[8] if len(row) > 8 else 1
        fetched = row[9] if len(row) > 9 else FETCHED
        full.append((ticker, date, _f(o), _f(h), _f(lo), _f(c), _f(adj), v, run_id, fetched))
    return spark.createDataFrame(full, schemas.LANDED)


def _f(value):
    return None if value is None else float(value)


# A worked example: three tickers around a month end.
WORKED = [
    ("AA", "2024-01-30", 98, 102, 97, 100, 100),
    ("AA", "2024-01-31", 100, 112, 99, 110, 200),
    ("AA", "2024-02-01", 108, 111, 98, 99, 300),
    ("AA", "2024-02-02", 99, 101, 96, 99, 100),
    ("BB", "2024-01-31", 50, 52, 39, 40, 100),
    ("BB", "2024-02-02", 42, 51, 41, 50, 600),
    ("CC", "2024-02-02", 10, 10, 10, 10, 0),
]
