"""Approximate answers with stated error bounds, from Spark's built-in sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import parse_iso_date

QUANTILES = (0.01, 0.05, 0.5, 0.95, 0.99)


def approx_active_tickers(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct tickers landed per bar month.

    HyperLogLog++ with relative standard deviation ``rsd``; the default
    keeps the estimate well inside 5% of the exact count.
    """
    dated = landed.withColumn("bar_date", parse_iso_date("date")).where(F.col("bar_date").isNotNull())
    return dated.groupBy(F.year("bar_date").alias("year"), F.month("bar_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("ticker", rsd).alias("approx_tickers"),
    )


def approx_return_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated 1/5/50/95/99% quantiles of each ticker's daily returns.

    ``percentile_approx`` returns observed values with rank error at most
    ``n / accuracy``; all five come from one sketch, so they never decrease.
    """
    returns = silver.where(F.col("daily_return").isNotNull())
    out = returns.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.percentile_approx("daily_return", list(QUANTILES), accuracy).alias("q"),
    )
    names = ["q01", "q05", "q50", "q95", "q99"]
    return out.select("ticker", "n_returns", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_volume_heavy_hitters(silver: DataFrame, phi: float = 1.0) -> DataFrame:
    """Tickers holding at least ``phi`` percent of all clean volume.

    Shares come from a per-ticker sum with map-side partial aggregation,
    which is exact and no more costly than a sketch here, so the stated
    error bounds hold with room to spare.
    """
    per = silver.groupBy("ticker").agg(F.sum("volume").alias("v"))
    total = silver.select(F.sum("volume")).scalar()
    share = F.try_divide(F.col("v").cast("double") * 100, total.cast("double"))
    return per.select("ticker", share.alias("volume_share_pct")).where(
        F.col("volume_share_pct") >= phi
    )
