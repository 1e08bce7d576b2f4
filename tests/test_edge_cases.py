"""Edge cases of cleaning, returns, windows and reports (inputs are made up for the tests)."""

import datetime as dt

from barlake import schemas
from barlake.operators import clean, dashboard, indicators, layers, resample
from tests.landed_rows import landed

AT = "2024-03-01 00:00:00"
D = dt.date


def test_bad_dates_and_values_are_quarantined_not_raised(spark):
    bars = landed(
        spark,
        [
            ("AA", "2024-02-30", 1, 1, 1, 1, 10),  # impossible day
            ("AA", "2024-02-01 00:00:00", 1, 1, 1, 1, 10),  # time suffix
            ("AA", "n/a", 1, 1, 1, 1, 10),
            ("AA", "", 1, 1, 1, 1, 10),
            ("AA", "2024-2-1", 1, 1, 1, 1, 10),
            ("AA", "2024-02-05", float("nan"), 1, 1, 1, 10),
            ("AA", "2024-02-05", 1, 1, 1, None, 10),
            ("AA", "2024-02-05", 1, 1, 1, 1, None),
            ("AA", "2024-02-05", 1, 1, 1, 0, 10),  # zero close: no adjustment possible
            ("AA", "2024-02-05", 1, 1, 1, 2, 10, None),  # adj_close missing
            ("AA", "2024-02-05", 1, 1, 1, 2, 10, float("nan")),
            ("AA", "2024-02-06", 1, 2, 1, 2, 10, 1.0),  # kept, prices halved
        ],
    )
    reasons = [r["reason"] for r in clean.quarantine_bad_rows(bars).orderBy("date").collect()]
    assert sorted(reasons) == sorted(
        ["bad_date"] * 5 + ["missing_value"] * 3 + ["no_adjustment"] * 3
    )
    silver = layers.silver(bars, AT).collect()
    assert [(r["date"], r["open"], r["close"]) for r in silver] == [(D(2024, 2, 6), 0.5, 1.0)]


def test_duplicates_keep_highest_volume_then_prices(spark):
    bars = landed(
        spark,
        [
            ("AA", "2024-01-02", 1, 1, 1, 5, 100),
            ("AA", "2024-01-02", 1, 1, 1, 9, 99),
            ("AA", "2024-01-02", 1, 1, 1, 6, 100),
            ("AA", "2024-01-02", 1, 1, 1, 6, 100),
            ("AA", "2024-01-02", 1, 1, 1, 7, None),  # would win, but volume is missing
        ],
    )
    (row,) = clean.clean_bars(bars).collect()
    assert (row["close"], row["volume"]) == (6.0, 100)


def test_weekday_numbers_start_on_sunday(spark):
    bars = landed(spark, [("AA", "2024-01-07", 1, 1, 1, 1, 1), ("AA", "2024-01-08", 1, 1, 1, 1, 1)])
    got = {r["date"]: r["day_of_week"] for r in layers.silver(bars, AT).collect()}
    assert got == {D(2024, 1, 7): 1, D(2024, 1, 8): 2}


def test_zero_denominators_give_null(spark):
    bars = spark.createDataFrame(
        [("AA", D(2024, 1, 2), 0.0, 1.0, 0.0, 0.0, 5), ("AA", D(2024, 1, 3), 1.0, 2.0, 1.0, 2.0, 5)],
        "ticker string, date date, open double, high double, low double, close double, volume long",
    )
    returns = indicators.add_daily_return(bars).orderBy("date").collect()
    assert [r["daily_return"] for r in returns] == [None, None]
    daily = indicators.add_bar_attributes(indicators.add_daily_return(bars), AT)
    (month,) = resample.monthly_bars(daily).collect()
    assert month["monthly_return"] is None


def test_heatmap_leaves_out_all_null_periods(spark):
    monthly = spark.createDataFrame(
        [("AA", 2024, 1, 0.1), ("AA", 2024, 2, None), ("BB", 2024, 2, None), ("BB", 2024, 3, 0.2)],
        "ticker string, year int, month int, monthly_return double",
    )
    matrix = dashboard.monthly_return_matrix(monthly, ["AA", "BB"]).collect()
    assert [(r["ticker"], r["period"]) for r in matrix] == [("AA", "2024-01"), ("BB", "2024-03")]
    wide = dashboard.heatmap_wide(dashboard.monthly_return_matrix(monthly, ["AA", "BB"]))
    assert wide.columns == ["ticker", "2024-01", "2024-03"]


def test_ticker_text_is_kept_exactly(spark):
    bars = landed(spark, [("0417", "2024-01-02", 1, 1, 1, 1, 1), ("ABCD.B", "2024-01-02", 1, 1, 1, 1, 1)])
    universe = [r["ticker"] for r in dashboard.ticker_universe(layers.gold_daily(bars, AT)).collect()]
    assert universe == ["0417", "ABCD.B"]


def test_empty_selection_selects_nothing(spark):
    bars = landed(spark, [("AA", "2024-01-02", 1, 1, 1, 1, 1)])
    gold = layers.gold_daily(bars, AT)
    assert dashboard.returns_series(gold, []).count() == 0
    assert dashboard.cumulative_returns(layers.silver(bars, AT), []).count() == 0


def test_schemas_of_layers(spark):
    bars = landed(spark, [("AA", "2024-01-02", 1, 1, 1, 1, 1)])
    assert layers.silver(bars, AT).schema.fieldNames() == schemas.SILVER.fieldNames()
    assert layers.gold_daily(bars, AT).schema.fieldNames() == schemas.GOLD_DAILY.fieldNames()
    assert layers.gold_monthly(bars, AT).schema.fieldNames() == schemas.GOLD_MONTHLY.fieldNames()
    assert dict(layers.silver(bars, AT).dtypes)["ingestion_timestamp"] == "timestamp"


def test_live_stamp_is_the_query_time(spark):
    bars = landed(spark, [("AA", "2024-01-02", 1, 1, 1, 1, 1)])
    before = dt.datetime.now(dt.timezone.utc)
    (row,) = layers.silver(bars, None).collect()
    stamp = row["ingestion_timestamp"]
    stamp = stamp.replace(tzinfo=dt.timezone.utc) if stamp.tzinfo is None else stamp
    assert stamp >= before.replace(microsecond=0) - dt.timedelta(seconds=1)
