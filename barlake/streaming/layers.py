"""Keeping silver, gold daily and gold monthly current from a landed-bar stream.

No row is ever dropped for lateness: a bar of 2019 landing in 2026 still
updates its ticker.  Each micro-batch

1. sets aside rejected rows (quarantine, one partition per batch, so a
   replayed batch overwrites its own partition instead of duplicating it);
2. picks the preferred delivery per ``(ticker, date)`` in the batch;
3. merges those with the stored bars of the groups of tickers it touches;
4. recomputes returns, rolling indicators and monthly bars for those groups
   over their whole history, and replaces their partitions.

Tickers share a fixed number of groups, so the tables have as many files with a
hundred thousand tickers as with a thousand.  A ticker holds at most one bar per
calendar day, so step 4 does not depend on how many copies were landed.
Merging is a per-key maximum, hence idempotent: replaying a batch after a
failure leaves the same tables.  Progress lives in the query's checkpoint.
``ingestion_timestamp`` is the processing time of the batch that last
changed the row.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake import schemas
from barlake.operators.clean import best_bar_per_day, quarantine_bad_rows, usable_bars
from barlake.operators.indicators import to_gold_daily, to_silver
from barlake.operators.resample import monthly_bars
from barlake.plans.staging import finish_replacement, replace_partitions
from barlake.sources.layers import (
    GROUP,
    is_missing_path,
    read_layer,
    ticker_group,
    with_group,
    write_gold_daily,
    write_gold_monthly,
    write_silver,
)
from barlake.streaming.source import landed_stream

# Columns whose change marks a silver row as updated by a batch.
TRACKED = ("open", "high", "low", "close", "volume", "daily_return")


@dataclass(frozen=True)
class StreamPaths:
    """Tables and checkpoint of one layer stream."""

    root: str

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold_daily(self) -> str:
        return f"{self.root}/gold_daily"

    @property
    def gold_monthly(self) -> str:
        return f"{self.root}/gold_monthly"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _stored(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return read_layer(spark, path, schema)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None


def _write_silver(silver: DataFrame, path: str) -> None:
    """Replace the groups of tickers in ``silver``, each written by one task."""
    write_silver(silver, path, partition_by=(GROUP,), mode="dynamic")


class LayerStream:
    """The ``foreachBatch`` body maintaining the layer tables under ``paths``."""

    def __init__(self, paths: StreamPaths):
        self.paths = paths

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        finish_replacement(spark, self.paths.silver, schemas.SILVER, _write_silver)
        at = _dt.datetime.now(_dt.timezone.utc)
        rejected = quarantine_bad_rows(batch).withColumn("batch_id", F.lit(batch_id))
        (
            rejected.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.paths.quarantine)
        )
        candidates = best_bar_per_day(usable_bars(batch))
        touched = candidates.select(ticker_group()).distinct()
        stored = _stored(spark, self.paths.silver, with_group(schemas.SILVER))
        if stored is not None:
            stored = stored.join(touched, GROUP, "left_semi")
            history = stored.select(*candidates.columns).unionByName(candidates)
            merged = best_bar_per_day(history)
        else:
            merged = candidates
        fresh = to_silver(merged, at)
        if stored is not None:
            fresh = _keep_unchanged_stamps(fresh, stored)
        # An empty batch writes nothing, and a dynamic overwrite of nothing
        # leaves every partition as it was.
        fresh = fresh.select(*schemas.SILVER.fieldNames())
        silver = replace_partitions(fresh, self.paths.silver, _write_silver)
        write_gold_daily(to_gold_daily(silver), self.paths.gold_daily, (GROUP,), mode="dynamic")
        write_gold_monthly(monthly_bars(silver), self.paths.gold_monthly, (GROUP,), mode="dynamic")


def _keep_unchanged_stamps(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    before = stored.select(
        "ticker",
        "date",
        *[F.col(c).alias(f"old_{c}") for c in TRACKED],
        F.col("ingestion_timestamp").alias("old_stamp"),
    )
    joined = fresh.join(before, ["ticker", "date"], "left")
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    stamp = F.when(F.col("old_stamp").isNotNull() & same, F.col("old_stamp")).otherwise(
        F.col("ingestion_timestamp")
    )
    return joined.withColumn("ingestion_timestamp", stamp).select(*schemas.SILVER.fieldNames())


def start_layer_stream(
    spark: SparkSession,
    landing_dir: str,
    paths: StreamPaths,
    max_files_per_trigger: int = 1_000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once the folder is drained."""
    stream = landed_stream(spark, landing_dir, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(LayerStream(paths)).option(
        "checkpointLocation", paths.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_layer_stream(spark: SparkSession, landing_dir: str, paths: StreamPaths, max_files_per_trigger: int = 1_000) -> None:
    """Process everything currently landed, then return (restartable any time)."""
    query = start_layer_stream(spark, landing_dir, paths, max_files_per_trigger, True)
    query.awaitTermination()
