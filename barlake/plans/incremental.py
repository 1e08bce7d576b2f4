"""Incremental refresh: bring silver and gold up to date with one fetch run.

Only tickers the run delivered can change.  Its clean bars are merged with the
stored ones of those tickers, which hold all that cleaning compares, so earlier
deliveries are not read again.  The partitions of these tickers are replaced;
every other ticker's stay as stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators.clean import best_bar_per_day, clean_bars
from barlake.operators.indicators import to_gold_daily, to_silver
from barlake.operators.resample import monthly_bars
from barlake.plans.refresh import LayerPaths
from barlake.plans.staging import finish_replacement, replace_partitions
from barlake.sources.layers import read_layer, write_gold_daily, write_gold_monthly, write_silver


def refresh_after_run(
    spark: SparkSession, landed: DataFrame, run_id: int, paths: LayerPaths, at, silver_by: Sequence[str] = ("ticker", "year")
) -> None:
    """Merge the rows of ``run_id`` into the stored layers; doing it again changes nothing.

    ``silver_by`` names the columns that the stored silver is partitioned by.
    """
    def write(silver: DataFrame, path: str) -> None:
        write_silver(silver.repartition("ticker"), path, silver_by, mode="dynamic")

    finish_replacement(spark, paths.silver, schemas.SILVER, write)
    delivered = clean_bars(landed.where(F.col("run_id") == F.lit(run_id)))
    touched = delivered.select("ticker").distinct()
    stored = read_layer(spark, paths.silver, schemas.SILVER).join(touched, "ticker", "left_semi")
    bars = best_bar_per_day(stored.select(*delivered.columns).unionByName(delivered))
    silver = replace_partitions(to_silver(bars, at), paths.silver, write)
    write_gold_daily(to_gold_daily(silver), paths.gold_daily, mode="dynamic")
    write_gold_monthly(monthly_bars(silver), paths.gold_monthly, mode="dynamic")
