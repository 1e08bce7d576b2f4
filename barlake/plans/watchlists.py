"""A warehouse for every watch-list, built from that list's own fetch runs.

Each layer has one folder per list (``.../silver/watchlist_id=7``) that reads as
a table of its own.  All lists are built in the same Spark jobs, however many
there are.  What a run delivered broken or not at all is left out symbol by
symbol, so it never keeps the other symbols or lists from being built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from barlake import schemas
from barlake.functions import parse_iso_date, trend_signal
from barlake.functions.prices import PRICE_COLUMNS
from barlake.operators import ingest
from barlake.operators.clean import best_bar_per_day
from barlake.operators.indicators import to_gold_daily, to_silver
from barlake.operators.resample import monthly_bars
from barlake.plans.refresh import LayerPaths
from barlake.sources.landing import Landing
from barlake.sources.layers import read_layer

LIST = StructField("watchlist_id", LongType())
RUN = StructField("run_id", LongType())


def _with_list(schema: StructType, *more: StructField) -> StructType:
    return StructType([LIST, *schema.fields, *more])


def list_bronze(landing: Landing, start=ingest.DEFAULT_START) -> DataFrame:
    """Bronze of every list: per symbol, the rows of the list's last run that delivered it well, and that run."""
    status = ingest.run_symbol_status(landing.bars, landing.runs, landing.watch, start)
    runs = landing.runs.select("run_id", "watchlist_id", "started_at")
    well = status.where(F.col("status") == ingest.OK).join(runs, "run_id")
    last = well.groupBy("watchlist_id", "ticker").agg(F.max(F.struct("started_at", "run_id", "run_date")).alias("last"))
    chosen = last.select("ticker", "last.run_id", "last.run_date", F.lit(ingest.OK).alias("status"))
    return ingest.bronze_rows(landing.bars, chosen, start).join(runs.drop("started_at"), "run_id")


def _series_per_list(rows: DataFrame) -> DataFrame:
    """Rows whose ``ticker`` names the list too: the same symbol is a series of its own in every list."""
    return rows.withColumn("ticker", F.struct("watchlist_id", "ticker")).drop("watchlist_id")


def _per_list(rows: DataFrame) -> DataFrame:
    return rows.select("ticker.*", *(c for c in rows.columns if c != "ticker"))


def clean_bronze(bronze: DataFrame) -> DataFrame:
    """One bar per ticker and day from bronze, whose prices are adjusted already; incomplete rows are dropped."""
    whole = F.col("volume").isNotNull()
    for price in PRICE_COLUMNS:
        whole = whole & F.col(price).isNotNull() & ~F.isnan(price)
    return best_bar_per_day(bronze.where(whole).withColumn("date", parse_iso_date("date")))


def _store(rows: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Write one folder per list and return the table as stored.  A long list is spread over several files."""
    placed = rows.select(*schema.fieldNames()).hint("rebalance", LIST.name)
    order = [c for c in (LIST.name, "ticker", "date", "year", "month") if c in schema.fieldNames()]
    placed.sortWithinPartitions(*order).write.mode("overwrite").partitionBy(LIST.name).parquet(path)
    return read_layer(rows.sparkSession, path, schema)


def build_watchlist_warehouses(spark: SparkSession, landing: Landing, paths: LayerPaths, at) -> DataFrame:
    """Write bronze, silver and both gold tables of every watch-list; return the state of every symbol."""
    bronze = _store(list_bronze(landing), paths.bronze, _with_list(schemas.BRONZE, RUN))
    silver = _per_list(to_silver(clean_bronze(_series_per_list(bronze)), at))
    silver = _store(silver, paths.silver, _with_list(schemas.SILVER))
    gold = _store(_per_list(to_gold_daily(_series_per_list(silver))), paths.gold_daily, _with_list(schemas.GOLD_DAILY))
    _store(_per_list(monthly_bars(_series_per_list(silver))), paths.gold_monthly, _with_list(schemas.GOLD_MONTHLY))
    return symbol_states(landing.watch, bronze, gold)


def symbol_states(watch: DataFrame, bronze: DataFrame, gold: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Per list and symbol: the run it comes from, its rows and bars, and its latest close, averages and trend.

    Averages within ``tolerance`` of each other (relative to the long one) count
    as equal.  A symbol that no run delivered well has zeros and nulls.
    """
    symbol = ["watchlist_id", "ticker"]
    landed = bronze.groupBy(*symbol).agg(F.max("run_id").alias("run_id"), F.count("*").alias("bronze_rows"))
    newest = F.max_by(F.struct("date", "close", "ma_7", "ma_30"), "date").alias("newest")
    bars = gold.groupBy(*symbol).agg(F.count("*").alias("clean_bars"), newest)
    states = ingest.watchlist_symbols(watch).join(landed, symbol, "left").join(bars, symbol, "left")
    short, long = F.col("newest.ma_7"), F.col("newest.ma_30")
    level = F.when(F.abs(short - long) <= F.abs(long) * tolerance, long).otherwise(short)
    return states.select(
        *symbol, "run_id", F.coalesce("bronze_rows", F.lit(0)).alias("bronze_rows"), F.coalesce("clean_bars", F.lit(0)).alias("clean_bars"),
        F.col("newest.date").alias("latest_date"), F.col("newest.close").alias("latest_close"), short.alias("ma_7"), long.alias("ma_30"),
        F.when(F.col("newest").isNotNull(), trend_signal(level, long)).alias("signal"),
    )
