"""Hand-computed results on a small worked example and on frame boundaries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake.operators import dashboard, layers
from tests.landed_rows import WORKED, landed

AT = "2024-03-01 00:00:00"
D = dt.date


@pytest.fixture(scope="module")
def worked(spark):
    bars = landed(spark, WORKED)
    return layers.gold_daily(bars, AT), layers.gold_monthly(bars, AT)


def _rows(df, *cols):
    return {tuple(r[c] for c in cols[:2]): tuple(r[c] for c in cols[2:]) for r in df.collect()}


def test_daily_columns(worked):
    gold, _ = worked
    got = _rows(gold, "ticker", "date", "daily_return", "price_range", "ma_7", "volatility_7")
    expect = {
        ("AA", D(2024, 1, 30)): (None, 5, 100, None),
        ("AA", D(2024, 1, 31)): (0.1, 13, 105, None),
        ("AA", D(2024, 2, 1)): (-0.1, 13, 103, 0.141421),
        ("AA", D(2024, 2, 2)): (0.0, 5, 102, 0.1),
        ("BB", D(2024, 1, 31)): (None, 13, 40, None),
        ("BB", D(2024, 2, 2)): (0.25, 10, 45, None),
        ("CC", D(2024, 2, 2)): (None, 0, 10, None),
    }
    assert got.keys() == expect.keys()
    for key, values in expect.items():
        for g, e in zip(got[key], values):
            assert (g is None and e is None) or g == pytest.approx(e, abs=1e-6), (key, got[key])
    # Fewer than eight bars: the 30-bar columns equal the 7-bar ones, every signal NEUTRAL.
    assert gold.where(~F.col("ma_30").eqNullSafe(F.col("ma_7"))).count() == 0


def test_monthly_rows(worked):
    _, monthly = worked
    cols = ("ticker", "month", "monthly_open", "monthly_high", "monthly_low", "monthly_close",
            "monthly_volume", "avg_daily_return", "monthly_volatility", "trading_days",
            "monthly_return")
    got = _rows(monthly, *cols)
    expect = {
        ("AA", 1): (98, 112, 97, 110, 300, 0.1, None, 2, 0.122449),
        ("AA", 2): (108, 111, 96, 99, 400, -0.05, 0.070711, 2, -0.083333),
        ("BB", 1): (50, 52, 39, 40, 100, None, None, 1, -0.2),
        ("BB", 2): (42, 51, 41, 50, 600, 0.25, None, 1, 0.190476),
        ("CC", 2): (10, 10, 10, 10, 0, None, None, 1, 0.0),
    }
    assert got.keys() == expect.keys()
    for key, values in expect.items():
        for g, e in zip(got[key], values):
            assert (g is None and e is None) or g == pytest.approx(e, abs=1e-6), (key, got[key])


def test_monthly_open_close_ignore_arrival_order(spark, worked):
    _, monthly = worked
    shuffled = landed(spark, list(reversed(WORKED))).repartition(5, F.rand(11))
    again = layers.gold_monthly(shuffled, AT)
    assert monthly.exceptAll(again).count() == 0 and again.exceptAll(monthly).count() == 0


def test_kpi_snapshot_uses_previous_bar_in_range(worked):
    gold, _ = worked
    only = dashboard.kpi_snapshot(gold, ["AA", "CC"], "2024-02-01", "2024-02-01").collect()
    assert [(r["ticker"], r["delta"], r["daily_return_pct"]) for r in only] == [("AA", 0.0, -10.0)]
    full = {r["ticker"]: r for r in dashboard.kpi_snapshot(gold, ["AA", "CC", "ZZ"]).collect()}
    assert set(full) == {"AA", "CC"}
    assert full["AA"]["value_label"] == "$99.00" and full["AA"]["delta_label"] == "0.00 (0.00%)"
    assert full["CC"]["delta_label"] == "N/A"


def test_frame_boundaries(spark):
    start = dt.date(2024, 1, 1)
    rows = [("ONE", str(start + dt.timedelta(days=i)), c, c, c, c, 1) for i, c in enumerate(range(1, 36), 0)]
    gold = layers.gold_daily(landed(spark, rows), AT).withColumn("signal", F.expr(
        "CASE WHEN ma_7 > ma_30 THEN 'BULLISH' WHEN ma_7 < ma_30 THEN 'BEARISH' ELSE 'NEUTRAL' END"))
    by_row = {int(r["close"]): (r["ma_7"], r["ma_30"], r["signal"]) for r in gold.collect()}
    assert by_row[7] == (4, 4, "NEUTRAL")
    assert by_row[8] == (5, 4.5, "BULLISH")
    assert by_row[30] == (27, 15.5, "BULLISH")
    assert by_row[31] == (28, 16.5, "BULLISH")
    assert by_row[35] == (32, 20.5, "BULLISH")
