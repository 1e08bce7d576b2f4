"""What needs attention: days still to be fetched, and moves far beyond the usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.indicators import by_ticker
from barlake.operators.ingest import watchlist_symbols


def fetch_plan(silver: DataFrame, watch: DataFrame) -> DataFrame:
    """The unbroken stretches of market days that each watched symbol lacks since its first bar.

    Market days are numbered, so that a stretch is a jump in the numbers of
    neighbouring bars; no row is made for a single missing day.  ``reason`` is
    ``new`` for a symbol without any bar, ``behind`` for a stretch up to the
    last market day, else ``gap``.
    """
    # One row per day on which any symbol traded, however many symbols there are.
    market = silver.select("date").distinct().select("date", F.row_number().over(Window.orderBy("date")).alias("day"))
    symbols = watchlist_symbols(watch).select("ticker").distinct()
    bars = silver.select("ticker", "date").join(market, "date").select("ticker", "day")
    last = market.select(F.max("day")).scalar()
    known = symbols.join(bars, "ticker", "left")
    following = F.lead("day").over(Window.partitionBy("ticker").orderBy("day"))
    stretches = known.select(
        "ticker", F.coalesce(F.col("day") + 1, F.lit(1)).alias("first"), F.coalesce(following - 1, last).alias("last"),
        F.when(F.col("day").isNull(), "new").when(following.isNull(), "behind").otherwise("gap").alias("reason"),
    ).where("first <= last")
    return (
        stretches.join(market.select(F.col("day").alias("first"), F.col("date").alias("from_date")), "first")
        .join(market.select(F.col("day").alias("last"), F.col("date").alias("to_date")), "last")
        .select("ticker", "from_date", "to_date", (F.col("last") - F.col("first") + 1).cast("long").alias("n_days"), "reason")
    )


def unusual_moves(gold: DataFrame, min_move: float = 4.0, min_volume: float = 5.0) -> DataFrame:
    """Bars whose return or volume is a multiple of what the 30 bars before them made usual.

    ``move_ratio`` sets the return against the volatility up to the bar before,
    ``volume_ratio`` the volume against its mean over up to 30 bars before.
    """
    before = by_ticker().rowsBetween(-30, -1)
    rows = gold.select(
        "ticker", "date", "close", "daily_return",
        F.try_divide(F.abs("daily_return"), F.lag("volatility_30").over(by_ticker())).alias("move_ratio"),
        "volume", F.try_divide(F.col("volume").cast("double"), F.avg("volume").over(before)).alias("volume_ratio"),
    )
    return rows.where((F.col("move_ratio") >= min_move) | (F.col("volume_ratio") >= min_volume))
