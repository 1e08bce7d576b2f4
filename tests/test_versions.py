"""Adjustments and version histories on small examples worked out by hand."""

import datetime as dt

import pytest

from barlake.operators import versions
from tests.landed_rows import landed


def test_adjustments_stand_out_from_market_moves(spark):
    # Made up: a 20% rise, a two-for-one split, a dividend of 1%, and a close of which no return follows.
    closes = [("2024-01-02", 100, 50), ("2024-01-03", 120, 60), ("2024-01-04", 60, 60), ("2024-01-08", 59.4, 60)]
    rows = [("AA", day, c, c, c, c, 10, adj) for day, c, adj in closes] + [("BB", "2024-01-02", 1, 1, 1, 1, 1)]
    found = {(r["ticker"], r["date"].day): r for r in versions.adjustment_drift(landed(spark, rows)).collect()}
    assert found["AA", 2]["adjustment"] is None and not found["AA", 2]["flagged"] and not found["BB", 2]["flagged"]
    assert (found["AA", 3]["raw_return"], found["AA", 3]["adjusted_return"]) == (pytest.approx(0.2), pytest.approx(0.2))
    assert [found["AA", d]["flagged"] for d in (3, 4, 8)] == [False, True, True]
    assert [found["AA", d]["adjustment"] for d in (4, 8)] == [pytest.approx(2), pytest.approx(1 / 0.99)]


def test_versions_follow_each_other(spark):
    at = lambda hour: dt.datetime(2024, 2, 1, hour, tzinfo=dt.timezone.utc)
    row = lambda close, volume, hour: ("AA", "2024-01-02", 9, 9, 9, close, volume, close, 1, at(hour))
    rows = [row(9, 5, 1), row(9, 5, 1), row(9, 5, 2), row(8, 5, 3), row(8, 4, 3), row(9, 5, 4), ("AA", "n/a", 1, 1, 1, 1, 1)]
    found = versions.bar_version_history(landed(spark, rows)).selectExpr(
        "version", "close", "volume", "hour(valid_from)", "hour(valid_to)").orderBy("version").collect()
    assert [tuple(r) for r in found] == [(1, 9, 5, 1, 3), (2, 8, 5, 3, 4), (3, 9, 5, 4, None)]
