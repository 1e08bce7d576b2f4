"""Forecasts of each ticker's volatility over its next bars.

The forecast is a linear combination of volatilities known on the day: of the
last 7 and 30 bars and of the whole history so far.  Its weights are fitted on
bars whose future lies wholly before the split date.  A long history steadies
the short ones, which is where the forecast gains on the last 30 bars alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.indicators import by_ticker

FEATURES = ("known_7", "known_30", "known_all")


def with_outlook(daily: DataFrame, horizon: int = 30) -> DataFrame:
    """Bars with what is known of their volatility, and what the next ``horizon`` bars showed.

    ``actual_volatility`` and ``settled``, the date of the last of those bars,
    are NULL when fewer bars follow.
    """
    w = by_ticker()
    ahead, so_far = w.rowsBetween(1, horizon), w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    settled = F.lead("date", horizon).over(w)
    staged = daily.select(
        "ticker", "date", "volatility_7", "volatility_30",
        F.stddev_samp("daily_return").over(so_far).alias("known_all"),
        F.when(settled.isNotNull(), F.stddev_samp("daily_return").over(ahead)).alias("actual_volatility"),
        settled.alias("settled"),
    )
    known_30 = F.coalesce("volatility_30", "known_all")
    return staged.withColumns({"known_30": known_30, "known_7": F.coalesce(F.col("volatility_7"), known_30)})


def volatility_forecast(daily: DataFrame, split="2026-01-01", horizon: int = 30) -> DataFrame:
    """Forecast and actual volatility of the next ``horizon`` bars, for every bar from ``split`` on.

    A ticker without two returns yet is given the average of the bars learned
    from.  With no bar to learn from every forecast is NULL.  ``volatility_30``
    comes along as the forecast to beat.
    """
    bars = with_outlook(daily, horizon)
    split = F.lit(split).cast("date")
    past = bars.where((F.col("settled") < split) & F.col("actual_volatility").isNotNull())
    typical = past.agg(F.avg("actual_volatility")).first()[0]
    forecast = F.lit(typical).cast("double")
    usable = past.where(F.col("known_all").isNotNull())
    if not usable.isEmpty():
        rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(usable)
        model = LinearRegression(labelCol="actual_volatility", solver="normal", regParam=1e-9).fit(rows)
        terms = [F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)]
        fitted = F.greatest(F.lit(0.0), reduce(lambda a, b: a + b, terms, F.lit(float(model.intercept))))
        forecast = F.when(F.col("known_all").isNull(), forecast).otherwise(fitted)
    return bars.where(F.col("date") >= split).select(
        "ticker", "date", forecast.alias("predicted_volatility"), "actual_volatility", "volatility_30"
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute errors of the forecasts and of ``volatility_30``, over bars that have both and an outcome."""
    error = lambda name: F.avg(F.abs(F.col(name) - F.col("actual_volatility")))
    judged = forecasts.where(F.col("actual_volatility").isNotNull() & F.col("volatility_30").isNotNull())
    return judged.agg(
        F.count(F.lit(1)).alias("n_bars"),
        error("predicted_volatility").alias("forecast_error"),
        error("volatility_30").alias("volatility_30_error"),
    )
