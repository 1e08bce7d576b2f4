"""A bar store kept current by merging each fetch run.

The store holds one bar per ``(ticker, date)``: the usable delivery with
the latest ``fetched_at`` (ties broken by the cleaning preference), with
its run and landing time.  Merging is a per-key maximum, so it is
idempotent and order-free: merging a run twice, or resuming after a stop
and merging a run again, leaves the same store.  A merge reads and
rewrites only the ticker partitions the run touches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators.clean import usable_bars
from barlake.plans.progress import applied_runs, mark_applied, runs_in_order
from barlake.plans.staging import finish_replacement, replace_partitions
from barlake.sources.landing import Landing
from barlake.sources.layers import is_missing_path

# Newest delivery wins; equal landing times fall back to the cleaning preference.
LATEST_KEY = ("fetched_at", "volume", "close", "open", "high", "low", "run_id")


def latest_per_bar(rows: DataFrame) -> DataFrame:
    """One row per ``(ticker, date)``: the greatest by :data:`LATEST_KEY`."""
    best = rows.groupBy("ticker", "date").agg(F.max(F.struct(*LATEST_KEY)).alias("b"))
    return best.select(
        "ticker",
        "date",
        *[F.col(f"b.{c}").alias(c) for c in ("open", "high", "low", "close", "volume", "run_id", "fetched_at")],
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.BAR_STORE).parquet(path).select(*schemas.BAR_STORE.fieldNames())


def _store_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(schemas.BAR_STORE).parquet(path).schema
        return True
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return False


def _write(bars: DataFrame, path: str) -> None:
    clustered = bars.repartition("ticker").sortWithinPartitions("ticker", "date")
    writer = clustered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("ticker").parquet(path)


def merge_rows(spark: SparkSession, store_path: str, landed_rows: DataFrame) -> None:
    """Merge landed rows (any runs) into the store, rewriting touched tickers only."""
    finish_replacement(spark, store_path, schemas.BAR_STORE, _write)
    incoming = latest_per_bar(usable_bars(landed_rows))
    if _store_exists(spark, store_path):
        touched = incoming.select("ticker").distinct()
        stored = read_store(spark, store_path).join(touched, "ticker", "left_semi")
        incoming = latest_per_bar(stored.unionByName(incoming))
    replace_partitions(incoming.select(*schemas.BAR_STORE.fieldNames()), store_path, _write)


def merge_runs(spark: SparkSession, landing: Landing, store_path: str, log_path: str) -> list[int]:
    """Merge every fetch run not in the log yet, and return them in start order.

    A merge keeps the latest delivery whatever order runs come in, so all
    waiting runs are merged at once.  After a stop they are merged again.
    """
    done = applied_runs(spark, log_path)
    waiting = [run_id for run_id in runs_in_order(landing.runs) if run_id not in done]
    if waiting:
        merge_rows(spark, store_path, landing.bars.where(F.col("run_id").isin(waiting)))
        mark_applied(spark, log_path, *waiting)
    return waiting
