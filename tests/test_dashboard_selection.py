"""Dashboard datasets cover every ticker unless some are chosen."""

import datetime as dt

import pytest

from barlake.operators import dashboard, layers
from tests.landed_rows import landed

AT = "2024-03-01 00:00:00"
TICKERS = ["AA", "BB", "CC", "DD", "EE"]

# Made up: five tickers that all go from 10 to 12 in one month.
ROWS = [(t, day, c, c, c, c, v) for t in TICKERS for day, c, v in (("2024-01-30", 10, 100), ("2024-01-31", 12, 300))]


@pytest.fixture(scope="module")
def gold(spark):
    bars = landed(spark, ROWS)
    return layers.gold_daily(bars, AT), layers.gold_monthly(bars, AT)


@pytest.mark.parametrize("series", [dashboard.latest_signals, dashboard.kpi_snapshot, dashboard.returns_series,
                                    dashboard.volatility_series, dashboard.cumulative_returns])
def test_no_list_means_all_and_an_empty_list_none(gold, series):
    daily, _ = gold
    assert {r["ticker"] for r in series(daily).collect()} == set(TICKERS)
    assert {r["ticker"] for r in series(daily, ["BB", "EE"]).collect()} == {"BB", "EE"}
    assert series(daily, []).count() == 0


def test_values_of_a_late_ticker(gold):
    daily, monthly = gold
    grown = {(r["ticker"], r["date"]): r["cumulative_return"] for r in dashboard.cumulative_returns(daily).collect()}
    assert grown["EE", dt.date(2024, 1, 31)] == pytest.approx(0.2)
    matrix = {r["ticker"]: r["avg_monthly_return"] for r in dashboard.monthly_return_matrix(monthly).collect()}
    assert matrix == {t: pytest.approx(0.2) for t in TICKERS}
    wide = dashboard.heatmap_wide(dashboard.monthly_return_matrix(monthly))
    assert wide.columns == ["ticker", "2024-01"] and wide.count() == 5


def test_candlesticks_show_the_first_ticker(gold):
    daily, _ = gold
    assert [r["close"] for r in dashboard.candlestick_series(daily).collect()] == [10, 12]
    assert dashboard.candlestick_series(daily.where("false")).count() == 0
