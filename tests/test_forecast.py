"""Volatility forecasts: nothing from the future, and better than the last 30 bars; returns are made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barlake.operators.forecast import forecast_errors, volatility_forecast

DAILY = "ticker string, date date, daily_return double, volatility_7 double, volatility_30 double"
SPLIT = dt.date(2021, 1, 1)


def _deviation(values):
    known = [v for v in values if v is not None]
    mean = sum(known) / max(1, len(known))
    return (sum((v - mean) ** 2 for v in known) / (len(known) - 1)) ** 0.5 if len(known) > 1 else None


@pytest.fixture(scope="module")
def daily(spark):
    rng, rows = random.Random(9), []
    for ticker, size in (("CALM", 0.01), ("MIXED", 0.02), ("WILD", 0.05)):
        returns = [None] + [rng.gauss(0, size) for _ in range(499)]
        for n, value in enumerate(returns):
            day = dt.date(2020, 1, 1) + dt.timedelta(days=n)
            rows.append((ticker, day, value, _deviation(returns[max(0, n - 6) : n + 1]), _deviation(returns[max(0, n - 29) : n + 1])))
    return spark.createDataFrame(rows, DAILY).cache()


def test_forecasts_beat_the_last_30_bars(daily):
    made = volatility_forecast(daily, SPLIT)
    assert made.count() == daily.where(F.col("date") >= SPLIT).count()
    errors = forecast_errors(made).first()
    assert errors["n_bars"] > 300 and errors["forecast_error"] < errors["volatility_30_error"]


def test_actual_volatility_is_that_of_the_next_30_bars(daily):
    returns = [r["daily_return"] for r in daily.where("ticker = 'WILD'").orderBy("date").collect()]
    found = volatility_forecast(daily, SPLIT).where("ticker = 'WILD'").orderBy("date").collect()
    assert found[0]["actual_volatility"] == pytest.approx(_deviation(returns[367:397]))
    assert [r["actual_volatility"] for r in found[-30:]] == [None] * 30


def test_later_bars_change_no_earlier_forecast(daily):
    """Returns after the first week of forecasts are blown up; that week's forecasts stay."""
    week = SPLIT + dt.timedelta(days=7)
    later = daily.withColumn("daily_return", F.when(F.col("date") > week, F.col("daily_return") * 100).otherwise(F.col("daily_return")))
    one, other = (
        {(r["ticker"], r["date"]): r["predicted_volatility"] for r in volatility_forecast(rows, SPLIT).where(F.col("date") <= week).collect()}
        for rows in (daily, later)
    )
    assert one.keys() == other.keys() and all(one[key] == pytest.approx(other[key]) for key in one)
