"""Small examples of reports, analytics and checks with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import dashboard, indicators, layers, quality, resample
from tests.landed_rows import WORKED, landed

TUE, WED, THU, FRI = (dt.date(2024, 1, 30) + dt.timedelta(days=i) for i in range(4))
DAYS = [dt.date(2024, 5, i) for i in range(1, 7)]
TREND = "ticker string, date date, close double, daily_return double, ma_7 double, ma_30 double"


def _is(df, columns, expected):
    """``df`` holds exactly the expected values of the named columns, in any order."""
    key = lambda row: tuple(str(value) for value in row[:4])
    got = sorted((tuple(r) for r in df.select(*columns.split()).collect()), key=key)
    near = lambda a, b: a == pytest.approx(b, abs=1e-9) if isinstance(a, float) and b is not None else a == b
    assert len(got) == len(expected), got
    for one, other in zip(got, sorted(expected, key=key)):
        assert len(one) == len(other) and all(map(near, one, other)), (one, other)


@pytest.fixture(scope="module")
def gold(spark):
    return layers.gold_daily(landed(spark, WORKED), "2024-03-01").cache()


@pytest.fixture(scope="module")
def monthly(spark):
    return layers.gold_monthly(landed(spark, WORKED), "2024-03-01").cache()


@pytest.fixture(scope="module")
def trend(spark):
    """One ticker that turns bullish, bearish and bullish again, and one whose averages differ by rounding only."""
    rows = [("T", DAYS[0], 100.0, None, 1.0, 1.0), ("T", DAYS[1], 110.0, 0.1, 2.0, 1.0), ("T", DAYS[2], 121.0, 0.1, 2.0, 1.0),
            ("T", DAYS[3], 60.5, -0.5, 1.0, 2.0), ("T", DAYS[4], 121.0, 1.0, 2.0, 1.0),
            ("U", DAYS[0], 10.0, None, 1.0 + 1e-13, 1.0), ("U", DAYS[1], 15.0, 0.5, 1.0, 1.0)]
    return spark.createDataFrame(rows, TREND)


def test_longer_periods(gold):
    week = [("AA", 98.0, 112.0, 96.0, 99.0, 700, 4, 1 / 98), ("BB", 50.0, 52.0, 39.0, 50.0, 700, 2, 0.0), ("CC", 10.0, 10.0, 10.0, 10.0, 0, 1, 0.0)]
    names = "ticker {0}_open {0}_high {0}_low {0}_close {0}_volume trading_days {0}_return"
    _is(resample.weekly_bars(gold), names.format("weekly"), week)
    assert {r["week_start"] for r in resample.weekly_bars(gold).collect()} == {dt.date(2024, 1, 29)}
    _is(resample.yearly_bars(gold), names.format("yearly"), week)


def test_long_averages_start_short(gold):
    _is(indicators.long_moving_averages(gold.where("ticker = 'AA'"), (2, 3)), "date ma_2 ma_3",
        [(TUE, 100.0, 100.0), (WED, 105.0, 105.0), (THU, 104.5, 103.0), (FRI, 99.0, 308 / 3)])


def test_growth_since_the_first_bar(gold):
    _is(dashboard.cumulative_returns(gold, ["AA", "BB"], end=THU), "ticker date cumulative_return",
        [("AA", TUE, 0.0), ("AA", WED, 0.1), ("AA", THU, -0.01), ("BB", WED, 0.0)])


def test_days_missing_inside_a_history(gold):
    _is(quality.missing_trading_days(gold), "ticker date", [("BB", THU)])


def test_volumes_that_disagree_are_reported(gold, monthly):
    broken = monthly.where("ticker != 'BB' or month != 2").withColumn(
        "monthly_volume", F.expr("if(ticker = 'AA' and month = 1, 1L, monthly_volume)"))
    _is(quality.monthly_volume_reconciliation(gold, broken), "ticker year month daily_volume monthly_volume",
        [("AA", 2024, 1, 300, 1), ("BB", 2024, 2, 600, None)])


def test_repeated_and_revised_deliveries(spark):
    at = lambda day: dt.datetime(2024, 5, day, 12, tzinfo=dt.timezone.utc)
    bar = lambda ticker, close, run, day: (ticker, "2024-05-01", 1, 1, 1, close, 100, close, run, at(day))
    bars = landed(spark, [bar("AA", 10, 1, 2), bar("AA", 11, 2, 3), bar("AA", 11, 3, 11), bar("BB", 5, 1, 2), bar("BB", 5, 1, 2), bar("CC", 5, 1, 2)])
    _is(quality.duplicate_bar_report(bars), "ticker date n_rows n_runs n_versions", [("AA", DAYS[0], 3, 3, 2), ("BB", DAYS[0], 2, 1, 1)])
    days = quality.revision_report(bars).withColumns({f"{x}_day": F.dayofmonth(f"{x}_fetched_at") for x in ("first", "last")})
    _is(days, "ticker n_versions first_day first_close first_volume last_day last_close last_volume", [("AA", 2, 2, 10.0, 100, 11, 11.0, 100)])
    _is(quality.delivery_lag_stats(bars), "ticker n_rows min_lag_days max_lag_days avg_lag_days n_late",
        [("AA", 3, 1, 10, 13 / 3, 1), ("BB", 2, 1, 1, 1.0, 0), ("CC", 1, 1, 1, 1.0, 0)])


def test_inconsistent_bars(spark):
    silver = layers.silver(landed(spark, [("AA", "2024-05-01", 5, 4, 6, 5, 1), ("BB", "2024-05-01", 5, 6, 4, 7, -1), ("CC", "2024-05-01", 1, 1, 1, 1, 1)]), "2024-06-01")
    _is(quality.ohlc_consistency_check(silver), "ticker issues", [
        ("AA", ["high_below_low", "open_outside_range", "close_outside_range"]), ("BB", ["close_outside_range", "negative_volume"])])


def test_splits_and_run_differences(spark):
    split = landed(spark, [("AA", "2024-05-01", 1, 1, 1, 100, 1, 50), ("AA", "2024-05-02", 1, 1, 1, 50, 1, 50)])
    _is(quality.split_events(split), "ticker date previous_close close ratio kind", [("AA", DAYS[1], 100.0, 50.0, 2.0, "split")])
    bar = lambda day, close, run: ("AA", f"2024-05-0{day}", 1, 1, 1, close, 1, close, run)
    bars = landed(spark, [bar(1, 10, 1), bar(2, 10, 1), bar(1, 10, 2), bar(1, 11, 3), bar(3, 10, 3)])
    hour = lambda h: dt.datetime(2024, 5, 6, h, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame([(i, 7, DAYS[5], "manual", hour(i), None if i == 2 else hour(i + 1)) for i in (1, 2, 3)], schemas.FETCH_RUNS)
    _is(quality.run_diff(bars, runs), "run_id previous_run_id date change previous_close close",
        [(3, 1, DAYS[0], "revised", 10.0, 11.0), (3, 1, DAYS[1], "withdrawn", 10.0, None), (3, 1, DAYS[2], "added", None, 10.0)])
