"""Datasets behind the dashboard panels.

A selection is a ticker list plus an inclusive date range.  No ticker list
means every ticker, an empty one none.  Indicators are always read from the full-history gold rows and only
then filtered, so the first bar in range keeps its lookback.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import period_label, round_half_even, trend_signal


def ticker_universe(daily: DataFrame, n: int | None = None) -> DataFrame:
    """Distinct tickers in code-point order, the first ``n`` if given."""
    out = daily.select("ticker").distinct().orderBy("ticker")
    return out.limit(n) if n is not None else out


def date_bounds(daily: DataFrame) -> DataFrame:
    """The first and last bar date over all tickers (NULLs when empty)."""
    return daily.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def select_tickers(df: DataFrame, tickers: Sequence[str] | None) -> DataFrame:
    """Rows of the chosen tickers (exact text); ``None`` picks all."""
    if tickers is None:
        return df
    return df.where(F.col("ticker").isin(list(tickers)))


def select_bars(
    daily: DataFrame, tickers: Sequence[str] | None = None, start=None, end=None
) -> DataFrame:
    """Bars of the selected tickers with ``start <= date <= end`` (open ends allowed)."""
    out = select_tickers(daily, tickers)
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end).cast("date"))
    return out


def latest_signals(daily: DataFrame, tickers=None, start=None, end=None) -> DataFrame:
    """Latest close, moving averages and trend state per selected ticker.

    Each of close, ma_7 and ma_30 is the value at the latest date in range
    where that column is not NULL; the signal is that of the latest row.
    Numbers are rounded half to even on the binary value, as pandas does.
    """
    chosen = select_bars(daily, tickers, start, end)
    date = F.col("date")

    def last_known(column: str):
        return F.max_by(F.col(column), F.when(F.col(column).isNotNull(), date))

    out = chosen.groupBy("ticker").agg(
        F.max("date").alias("date"),
        round_half_even(last_known("close"), 2).alias("close"),
        round_half_even(last_known("ma_7"), 2).alias("ma_7"),
        round_half_even(last_known("ma_30"), 2).alias("ma_30"),
        F.max_by(trend_signal(), date).alias("signal"),
    )
    return out.orderBy("ticker")


def kpi_snapshot(daily: DataFrame, tickers=None, start=None, end=None) -> DataFrame:
    """Headline figures per selected ticker with bars in range.

    ``delta`` is the change from the previous bar inside the range (0 with
    a single bar); ``daily_return_pct`` is the stored full-history return.
    """
    chosen = select_bars(daily, tickers, start, end)
    previous = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    stepped = chosen.withColumn("delta", F.col("close") - F.coalesce(previous, F.col("close")))
    last = stepped.groupBy("ticker").agg(
        F.max_by(F.struct("date", "close", "delta", "daily_return"), "date").alias("last")
    )
    pct = F.col("last.daily_return") * 100
    return last.select(
        "ticker",
        F.col("last.date").alias("date"),
        F.col("last.close").alias("close"),
        F.col("last.delta").alias("delta"),
        pct.alias("daily_return_pct"),
        F.format_string("$%.2f", F.col("last.close")).alias("value_label"),
        F.when(
            F.col("last.daily_return").isNotNull(),
            F.format_string("%.2f (%.2f%%)", F.col("last.delta"), pct),
        )
        .otherwise(F.lit("N/A"))
        .alias("delta_label"),
    )


def candlestick_series(daily: DataFrame, ticker: str | None = None, start=None, end=None) -> DataFrame:
    """Prices and both moving averages of one ticker in date order.

    With no ticker the first one in text order is shown.  Its name is looked
    up beforehand, so that the filter on it reaches the files.
    """
    if ticker is None:
        ticker = daily.agg(F.min("ticker")).first()[0]
    chosen = select_bars(daily, [ticker] if ticker is not None else [], start, end)
    return chosen.select("date", "open", "high", "low", "close", "ma_7", "ma_30").orderBy("date")


def candlesticks(daily: DataFrame, tickers=None, start=None, end=None) -> DataFrame:
    """Prices and both moving averages of all selected tickers, by ticker then date."""
    chosen = select_bars(daily, tickers, start, end)
    return chosen.select("ticker", "date", "open", "high", "low", "close", "ma_7", "ma_30").orderBy("ticker", "date")


def returns_series(daily: DataFrame, tickers=None, start=None, end=None) -> DataFrame:
    """Stored daily returns of the selected tickers, by date then ticker."""
    chosen = select_bars(daily, tickers, start, end)
    return chosen.select("date", "ticker", "daily_return").orderBy("date", "ticker")


def volatility_series(daily: DataFrame, tickers=None, start=None, end=None) -> DataFrame:
    """Stored 30-bar volatility of the selected tickers, by date then ticker."""
    chosen = select_bars(daily, tickers, start, end)
    return chosen.select("date", "ticker", "volatility_30").orderBy("date", "ticker")


def monthly_return_matrix(monthly: DataFrame, tickers=None) -> DataFrame:
    """Long-form heatmap data: mean monthly return per ticker and ``YYYY-MM``.

    The date range does not apply; pairs with no non-NULL return are left out.
    """
    chosen = select_tickers(monthly, tickers).where(F.col("monthly_return").isNotNull())
    out = (
        chosen.withColumn("period", period_label("year", "month"))
        .groupBy("ticker", "period")
        .agg(F.avg("monthly_return").alias("avg_monthly_return"))
    )
    return out.orderBy("ticker", "period")


def heatmap_wide(matrix: DataFrame, periods: Sequence[str] | None = None) -> DataFrame:
    """The matrix pivoted to one column per period (sorted), one row per ticker.

    The number of columns is the number of months in the history, a small
    calendar-bounded list; Spark finds and sorts it with one extra job
    unless ``periods`` is given.
    """
    grouped = matrix.groupBy("ticker")
    pivoted = grouped.pivot("period", sorted(periods)) if periods else grouped.pivot("period")
    return pivoted.agg(F.max("avg_monthly_return")).orderBy("ticker")


def cumulative_returns(silver: DataFrame, tickers=None, start=None, end=None) -> DataFrame:
    """Growth of each selected ticker since its first bar in range."""
    chosen = select_bars(silver, tickers, start, end)
    base = F.min_by("close", "date").over(Window.partitionBy("ticker"))
    out = chosen.select(
        "date", "ticker", "close", (F.try_divide(F.col("close"), base) - 1).alias("cumulative_return")
    )
    return out.orderBy("ticker", "date")
