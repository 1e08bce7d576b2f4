"""Resampling clean daily bars to weeks, months and years.

Open and close are the open of the period's earliest date and the close of
its latest date (``min_by`` / ``max_by`` on date), so the result does not
depend on the order rows arrive in.  All aggregates are partial-aggregation
friendly: Spark combines map-side before shuffling on the period key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake import schemas


def _ohlcv(prefix: str) -> list[Column]:
    return [
        F.min_by("open", "date").alias(f"{prefix}_open"),
        F.max("high").alias(f"{prefix}_high"),
        F.min("low").alias(f"{prefix}_low"),
        F.max_by("close", "date").alias(f"{prefix}_close"),
        F.sum("volume").alias(f"{prefix}_volume"),
    ]


def _period_return(prefix: str) -> Column:
    close, open_ = F.col(f"{prefix}_close"), F.col(f"{prefix}_open")
    return F.try_divide(close - open_, open_)


def monthly_bars(daily: DataFrame) -> DataFrame:
    """Monthly bars per ticker with return statistics and open-to-close return.

    ``avg_daily_return`` and ``monthly_volatility`` use the month's non-NULL
    daily returns (the first bar's return reaches back into the previous
    month); ``monthly_return`` is NULL when the monthly open is 0.
    """
    out = daily.groupBy("ticker", "year", "month").agg(
        *_ohlcv("monthly"),
        F.avg("daily_return").alias("avg_daily_return"),
        F.stddev_samp("daily_return").alias("monthly_volatility"),
        F.count("date").alias("trading_days"),
    )
    out = out.withColumn("monthly_return", _period_return("monthly"))
    return out.select(*schemas.GOLD_MONTHLY.fieldNames())


def iso_week_start(date: Column | str = "date") -> Column:
    """Monday of the ISO week holding ``date`` (weeks across a year end stay whole)."""
    date = F.col(date) if isinstance(date, str) else date
    return F.date_sub(date, (F.dayofweek(date) + F.lit(5)) % F.lit(7))


def weekly_bars(daily: DataFrame) -> DataFrame:
    """ISO-week bars per ticker, keyed by the week's Monday."""
    out = (
        daily.withColumn("week_start", iso_week_start("date"))
        .groupBy("ticker", "week_start")
        .agg(*_ohlcv("weekly"), F.count(F.lit(1)).alias("trading_days"))
        .withColumn("weekly_return", _period_return("weekly"))
    )
    return out.select(
        "ticker",
        "week_start",
        "weekly_open",
        "weekly_high",
        "weekly_low",
        "weekly_close",
        "weekly_volume",
        "trading_days",
        "weekly_return",
    )


def yearly_bars(daily: DataFrame) -> DataFrame:
    """Calendar-year bars per ticker with the open-to-close yearly return."""
    out = (
        daily.groupBy("ticker", "year")
        .agg(*_ohlcv("yearly"), F.count(F.lit(1)).alias("trading_days"))
        .withColumn("yearly_return", _period_return("yearly"))
    )
    return out.select(
        "ticker",
        "year",
        "yearly_open",
        "yearly_high",
        "yearly_low",
        "yearly_close",
        "yearly_volume",
        "trading_days",
        "yearly_return",
    )
