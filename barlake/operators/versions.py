"""What the vendor changed about a bar: adjustments between days, and versions over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import parse_iso_date
from barlake.functions.prices import adjusted_prices, adjustment_factor
from barlake.operators.clean import PREFERENCE, rejection_reason
from barlake.operators.indicators import by_ticker

VALUES = ("open", "high", "low", "close", "adj_close", "volume")


def _preferred(landed: DataFrame, *keys: str) -> DataFrame:
    """Per key, the usable delivery cleaning would keep, with its values as landed."""
    usable = rejection_reason(landed).where(F.col("reason").isNull()).withColumn("date", parse_iso_date("date"))
    adjusted = adjusted_prices(adjustment_factor())
    preference = [adjusted.get(name, F.col(name)).alias(f"by_{name}") for name in PREFERENCE]
    best = usable.groupBy(*keys).agg(F.max(F.struct(*preference, "close", "open", "high", "low", "adj_close", "volume")).alias("best"))
    return best.select(*keys, *(F.col(f"best.{name}").alias(name) for name in VALUES))


def _finite(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)


def adjustment_drift(landed: DataFrame, min_gap: float = 0.005) -> DataFrame:
    """Returns from raw and from adjusted closes of every bar, and what sets them apart.

    ``adjustment`` is near 2 for a two-for-one split, near 1.01 for a dividend
    of 1% of the price, and near 1 for a market move; days on which it is more
    than ``min_gap`` from 1 are flagged.
    """
    change = lambda name: _finite(F.try_divide(F.col(name), F.lag(name).over(by_ticker())) - 1)
    returns = _preferred(landed, "ticker", "date").select(
        "ticker", "date", change("close").alias("raw_return"), change("adj_close").alias("adjusted_return")
    )
    adjustment = _finite(F.try_divide(F.col("adjusted_return") + 1, F.col("raw_return") + 1))
    flagged = F.coalesce(F.abs(F.col("adjustment") - 1) > min_gap, F.lit(False))
    return returns.withColumn("adjustment", adjustment).withColumn("flagged", flagged)


def bar_version_history(landed: DataFrame) -> DataFrame:
    """Every delivered version of each bar with the time span in which it was the latest.

    A delivery that repeats the values before it adds no version; values that
    return after a change do.
    """
    order = Window.partitionBy("ticker", "date").orderBy("fetched_at")
    rows = _preferred(landed, "ticker", "date", "fetched_at").withColumn("values", F.struct(*VALUES))
    before = F.lag("values").over(order)
    changed = rows.select("*", (before.isNull() | ~before.eqNullSafe(F.col("values"))).alias("changed")).where("changed")
    return changed.select(
        "ticker", "date", F.row_number().over(order).alias("version"), *VALUES,
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(order).alias("valid_to"),
    )
