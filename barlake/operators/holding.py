"""Returns and averages over any span of time, from running totals.

A bar carries the totals of its symbol up to and including itself.  What lies
between two days is the difference of two rows, however long the span is.
Totals are decimals: differences of sums of floats would lose the small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.indicators import by_ticker

#: What is averaged, by the name of its total.
AVERAGED = {"returns": "daily_return", "volatilities": "volatility_30"}

TOTALS = ["n_bars", *(name for total in AVERAGED for name in (total, f"n_{total}"))]


def running_totals(gold: DataFrame) -> DataFrame:
    """Every bar's close and its symbol's totals so far: bars, returns and volatilities, and how many of these are known."""
    so_far = by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = [F.count("*").over(so_far).alias("n_bars")]
    for total, column in AVERAGED.items():
        exact = F.col(column).try_cast("decimal(38,18)")
        totals.append(F.coalesce(F.sum(exact).over(so_far), F.lit(0)).cast("decimal(38,18)").alias(total))
        totals.append(F.count(exact).over(so_far).alias(f"n_{total}"))
    return gold.select("ticker", "date", "close", *totals)


def _between(total: str, until: str, before: str) -> Column:
    """A total at the end of a span, less what it was before the span."""
    return F.col(f"{until}.{total}") - F.coalesce(F.col(f"{before}.{total}"), F.lit(0))


def _mean(total: str, until: str, before: str) -> Column:
    known = _between(f"n_{total}", until, before)
    return F.try_divide(_between(total, until, before).cast("double"), known)


def span_averages(totals: DataFrame, start, end) -> DataFrame:
    """Bars and mean daily return and volatility per symbol with ``start <= date <= end``, from two rows each."""
    row = F.struct(*TOTALS)
    last = lambda when: F.max_by(F.when(when, row), F.when(when, F.col("date")))
    ends = totals.groupBy("ticker").agg(
        last(F.col("date") <= F.lit(end)).alias("until"), last(F.col("date") < F.lit(start)).alias("before")
    )
    spans = ends.select(
        "ticker", _between("n_bars", "until", "before").alias("n_bars"),
        _mean("returns", "until", "before").alias("avg_daily_return"), _mean("volatilities", "until", "before").alias("avg_volatility_30"),
    )
    return spans.where("n_bars > 0")


def holding_period_returns(gold: DataFrame) -> DataFrame:
    """What holding each symbol over every span of calendar years returned, and how much it fluctuated.

    A span begins and ends in a year with bars.  It is bought at the close
    before its first bar, or at the first bar's if there is none before.
    """
    years = running_totals(gold).groupBy("ticker", F.year("date").alias("year")).agg(
        F.min_by("close", "date").alias("first_close"), F.max_by(F.struct("close", *TOTALS), "date").alias("until")
    )
    order = Window.partitionBy("ticker").orderBy("year")
    starts = years.select("ticker", F.col("year").alias("start_year"), "first_close", F.lag("until").over(order).alias("before"))
    spans = starts.join(years.select("ticker", F.col("year").alias("end_year"), "until"), "ticker").where("start_year <= end_year")
    base = F.when(F.col("before").isNull(), F.col("first_close")).otherwise(F.col("before.close"))
    return spans.select(
        "ticker", "start_year", "end_year", _between("n_bars", "until", "before").alias("n_bars"),
        (F.try_divide(F.col("until.close"), base) - 1).alias("total_return"),
        _mean("returns", "until", "before").alias("avg_daily_return"), _mean("volatilities", "until", "before").alias("avg_volatility_30"),
    )
