"""Laws the layers obey: idempotent cleaning, append stability, share totals."""

import datetime as dt

from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import layers
from barlake.sources import open_landing

AT = "2027-01-10 00:00:00"


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _as_landed(silver):
    return silver.select(
        "ticker",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "open", "high", "low", "close",
        F.col("close").alias("adj_close"),
        "volume",
        F.lit(1).cast("long").alias("run_id"),
        F.lit(dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp").alias("fetched_at"),
    ).select(*schemas.LANDED.fieldNames())


def test_cleaning_clean_bars_changes_nothing(spark, odd_dir):
    silver = layers.silver(open_landing(spark, odd_dir).bars, AT)
    again = layers.silver(_as_landed(silver), AT)
    cols = ["ticker", "date", "volume", "year", "month", "day_of_week"]
    assert _same(silver.select(*cols), again.select(*cols))
    diff = silver.alias("a").join(again.alias("b"), ["ticker", "date"]).where(
        F.abs(F.col("a.close") - F.col("b.close")) > 1e-9 * F.abs(F.col("a.close"))
    )
    assert diff.count() == 0


def test_appending_later_bars_keeps_earlier_rows(spark, sf_tiny):
    bars = open_landing(spark, sf_tiny).bars
    cutoff = "2024-01-01"
    early = bars.where(F.col("date") < cutoff)
    gold_all = layers.gold_daily(bars, AT).where(F.col("date") < cutoff)
    gold_early = layers.gold_daily(early, AT)
    assert _same(gold_all, gold_early)
