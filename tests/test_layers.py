"""Silver, gold and quarantine against reference SQL, plus their laws."""

import os

from pyspark.sql import functions as F

from barlake import jobs, schemas
from barlake.operators import clean, layers
from barlake.sources import open_landing
from tests.landed_rows import landed

AT = jobs.REFRESH_AT


def test_quarantine_and_usable_rows_partition_the_landing(spark, odd_dir):
    landed = open_landing(spark, odd_dir).bars
    total = landed.count()
    assert clean.quarantine_bad_rows(landed).count() + clean.usable_bars(landed).count() == total


def test_silver_is_unique_and_order_independent(spark, sf_tiny):
    landed = open_landing(spark, sf_tiny).bars
    silver = layers.silver(landed, AT)
    assert silver.groupBy("ticker", "date").count().where("count > 1").count() == 0
    shuffled = landed.repartition(7, F.rand(3))
    a = silver.exceptAll(layers.silver(shuffled, AT)).count()
    b = layers.silver(shuffled, AT).exceptAll(silver).count()
    assert a == 0 and b == 0


def test_monthly_volume_adds_up_to_daily_volume(spark, sf_tiny):
    landed = open_landing(spark, sf_tiny).bars
    daily = layers.silver(landed, AT).groupBy("ticker", "year", "month").agg(F.sum("volume").alias("v"))
    monthly = layers.gold_monthly(landed, AT)
    joined = daily.join(monthly, ["ticker", "year", "month"], "full_outer")
    assert joined.where(F.col("v").isNull() | (F.col("v") != F.col("monthly_volume"))).count() == 0


def test_registering_gold_makes_one_folder_per_ticker_and_table(spark, scratch):
    """Clean bars are only passed on to gold, so they need no folder for every ticker and year."""
    rows = [(t, f"{year}-01-02", 1, 1, 1, 1, 1) for t in ("AA", "BB", "CC") for year in range(2019, 2025)]
    landed(spark, rows).write.parquet(f"{scratch}/root/vendor_bars.parquet")
    for name, schema in (("fetch_runs", schemas.FETCH_RUNS), ("watch_symbols", schemas.WATCH_SYMBOLS)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/root/{name}.parquet")
    counts = jobs.register_gold(spark, f"{scratch}/root", f"{scratch}/out").collect()
    assert {r["n_rows"] for r in counts} == {18} and len(counts) == 2
    assert len([f for _, folders, _ in os.walk(f"{scratch}/out") for f in folders if "=" in f]) == 6
