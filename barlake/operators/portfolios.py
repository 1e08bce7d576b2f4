"""Watch-lists as portfolios: how they would have done, and how to divide money among their symbols."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.ingest import normalised_symbol, watchlist_symbols

#: A division is taken as best when no symbol's covariance with it is below this share of its variance.
_GOOD = 0.9999

#: A variance of returns below this is rounding.
_FLAT = 1e-30


def monthly_price_returns(silver: DataFrame) -> DataFrame:
    """``ticker, month_start, price_return``: the last close of a month over that of the calendar month before, less 1.

    Months without a bar in the one before, or with a price of 0 there, are left out.
    """
    month = F.trunc("date", "month").alias("month_start")
    prices = silver.groupBy("ticker", month).agg(F.max_by("close", "date").alias("price"))
    in_order = Window.partitionBy("ticker").orderBy("month_start")
    before = F.when(F.lag("month_start").over(in_order) == F.add_months("month_start", -1), F.lag("price").over(in_order))
    returns = prices.select("ticker", "month_start", (F.try_divide("price", before) - 1).alias("price_return"))
    return returns.where(F.col("price_return").isNotNull())


def watchlist_portfolios(silver: DataFrame, watch: DataFrame, benchmark: str) -> DataFrame:
    """Every watch-list's return by month when its money is divided equally at each month's start.

    A list holds the symbols that were on it before the month began (UTC), so
    that entries added later change no earlier month.  ``value`` is what 100
    became since the list's first month; months without a holding have no row.
    """
    returns = monthly_price_returns(silver)
    entries = watch.select("watchlist_id", normalised_symbol("symbol").alias("ticker"), "added_at")
    entries = entries.where("ticker <> ''").groupBy("watchlist_id", "ticker").agg(F.min("added_at").alias("added_at"))
    month_began = F.unix_date("month_start").cast("long") * 86_400
    held = entries.join(returns, "ticker").where(F.unix_seconds("added_at") < month_began)
    months = held.groupBy("watchlist_id", "month_start").agg(
        F.count("*").alias("n_held"), F.avg("price_return").alias("portfolio_return")
    )
    against = returns.where(F.col("ticker") == benchmark).select("month_start", F.col("price_return").alias("benchmark_return"))
    so_far = Window.partitionBy("watchlist_id").orderBy("month_start")
    return months.join(against, "month_start", "left").select(
        "watchlist_id", "month_start", "n_held", "portfolio_return", "benchmark_return",
        (F.product(F.col("portfolio_return") + 1).over(so_far) * 100).alias("value"),
    )


def _product_sum(left: Column, right: Column) -> Column:
    return F.aggregate(F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)


def recent_returns(silver: DataFrame, days: int, least: float) -> DataFrame:
    """``ticker, returns``: each symbol's returns on the latest ``days`` dates with any bar, less their mean.

    Symbols with a return on fewer than the share ``least`` of these dates are
    left out; a return that is missing or infinite counts as 0.
    """
    dates = silver.select("date").distinct().orderBy(F.desc("date")).limit(days)
    numbered = dates.select("date", (F.row_number().over(Window.orderBy("date")) - 1).alias("day"))
    n_dates = numbered.count()
    known = silver.join(F.broadcast(numbered), "date").where(F.abs("daily_return") < float("inf"))
    by_day = known.groupBy("ticker").agg(F.map_from_entries(F.collect_list(F.struct("day", "daily_return"))).alias("by_day"))
    row = F.transform(F.sequence(F.lit(0), F.lit(max(n_dates, 1) - 1)), lambda day: F.coalesce(F.col("by_day")[day], F.lit(0.0)))
    rows = by_day.where(F.size("by_day") >= least * n_dates).select("ticker", row.alias("row"))
    mean = F.aggregate("row", F.lit(0.0), lambda total, x: total + x) / F.size("row")
    return rows.select("ticker", "row", mean.alias("mean")).select("ticker", F.transform("row", lambda x: x - F.col("mean")).alias("returns"))


def least_variance(returns: np.ndarray) -> np.ndarray:
    """Weights of at least 0 with sum 1 whose weighted sum of ``returns`` (one centred row per symbol) varies least.

    Symbols join one at a time, the one that lowers the variance most first;
    whatever would then fall below 0 leaves again.  Returns are scaled to one
    size, so that very restless symbols do not drown the others in rounding.
    """
    size = np.sqrt((returns**2).sum(axis=1))
    if size.min() ** 2 <= _FLAT * returns.shape[1]:
        return np.eye(len(returns))[size.argmin()]
    scaled = returns / size[:, None]
    alike = scaled @ scaled.T + 1e-12 * np.eye(len(size))
    wanted = size.min() / size
    held, amounts = np.zeros(len(size), bool), np.zeros(len(size))
    for _ in range(20 * len(size)):
        gain = np.where(held, -np.inf, 1 - alike @ amounts / wanted)
        if gain.max() <= (1 - _GOOD) / 10:
            break
        held[gain.argmax()] = True
        while True:
            best = np.zeros(len(size))
            best[held] = np.linalg.solve(alike[np.ix_(held, held)], wanted[held])
            below = held & (best <= 0)
            if not below.any():
                break
            room = np.full(len(size), np.inf)
            room[below] = amounts[below] / np.maximum(amounts[below] - best[below], np.finfo(float).tiny)
            amounts = amounts + room.min() * (best - amounts)
            held &= room > room.min()
            amounts[~held] = 0
        amounts = best
    weights = amounts / size
    return weights / weights.sum()


def _divide(rows: pd.DataFrame) -> pd.DataFrame:
    """The best weights among some symbols of one list, and the returns of the whole on every row."""
    rows = rows.sort_values("ticker")
    returns = np.stack(rows["returns"].to_numpy())
    weights = least_variance(returns)
    whole = weights @ returns
    return rows[["watchlist_id", "ticker"]].assign(weight=weights, whole=[whole] * len(rows))


def minimum_variance_weights(
    silver: DataFrame, watch: DataFrame, days: int = 250, least: float = 0.8, at_once: int = 250
) -> DataFrame:
    """For every watch-list, the division of money among its symbols whose daily returns vary least.

    Weights are at least 0 and sum to 1.  ``portfolio_volatility`` is the
    sample deviation of the whole over the latest ``days`` market dates (0 with
    a single one).  Symbols need a return on the share ``least`` of the dates.

    A task never sees a list whole: it divides money among ``at_once`` of the
    calmest symbols, Spark compares every other symbol of the list with the
    result, and those that would lower its variance most join the ones held.
    That repeats until no symbol would; what is held never exceeds the number of dates.
    """
    candidates = watchlist_symbols(watch).join(recent_returns(silver, days, least), "ticker").checkpoint()
    own = _product_sum(F.col("returns"), F.col("returns"))
    foremost = lambda order: F.row_number().over(Window.partitionBy("watchlist_id").orderBy(order, "ticker")) <= at_once
    chosen = candidates.withColumn("first", foremost(own)).where("first").drop("first")
    shape = "watchlist_id long, ticker string, weight double, whole array<double>"
    variance = None
    while True:
        weights = chosen.groupBy("watchlist_id").applyInPandas(_divide, shape).checkpoint()
        wholes = weights.groupBy("watchlist_id").agg(F.first("whole").alias("whole"))
        wholes = wholes.withColumn("variance", _product_sum(F.col("whole"), F.col("whole")))
        compared = candidates.join(wholes, "watchlist_id").join(weights.drop("whole"), ["watchlist_id", "ticker"], "left")
        shared = _product_sum(F.col("returns"), F.col("whole"))
        better = compared.where(F.col("weight").isNull() & (F.col("variance") > _FLAT * days)).withColumn("shared", shared)
        better = better.where(F.col("shared") < _GOOD * F.col("variance"))
        # A list whose variance no longer falls is as good as rounding allows.
        if variance is not None:
            better = better.join(variance, "watchlist_id", "left").where("before is null or variance < before * (1 - 1e-9)")
        joining = better.withColumn("first", foremost(F.col("shared"))).where("first").select(*candidates.columns).checkpoint()
        if joining.isEmpty():
            break
        variance = wholes.select("watchlist_id", F.col("variance").alias("before"))
        held = candidates.join(weights.where("weight > 0").select("watchlist_id", "ticker"), ["watchlist_id", "ticker"], "left_semi")
        chosen = held.unionByName(joining)
    deviation = F.sqrt(F.try_divide("variance", F.size("whole") - 1))
    return compared.select(
        "watchlist_id", "ticker", F.coalesce("weight", F.lit(0.0)).alias("weight"),
        F.coalesce(deviation, F.lit(0.0)).alias("portfolio_volatility"),
    )
