"""Small continuously maintained views: latest close per ticker, run progress.

Both are streaming aggregations whose state lives in Spark's state store
(one entry per ticker, or per run and ticker), so a restart resumes from
the checkpoint without counting a row twice.  Each micro-batch writes only the
rows it changed; readers take the last one of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.operators.clean import PREFERENCE, rejection_reason, usable_bars
from barlake.streaming.source import landed_stream, start_stateful

LATEST_CLOSE = "ticker string, latest_date date, latest_close double"
RUN_TICKER_COUNTS = (
    "run_id long, ticker string, n_rows long, n_rejected long, first_fetched_at timestamp, last_fetched_at timestamp"
)


def latest_close_view(landed: DataFrame) -> DataFrame:
    """Latest bar date and its preferred close per ticker (batch or stream).

    The greatest ``(date, preference)`` over usable deliveries is the clean
    bar of the latest date, so a revision that cleaning would keep replaces
    the value and rejected rows never count.
    """
    best = usable_bars(landed).groupBy("ticker").agg(F.max(F.struct("date", *PREFERENCE)).alias("b"))
    return best.select("ticker", F.col("b.date").alias("latest_date"), F.col("b.close").alias("latest_close"))


def run_ticker_counts(landed: DataFrame) -> DataFrame:
    """Per fetch run and ticker: rows, rejected rows and landing span.

    This is the stateful part of run progress: its state holds one entry
    per (run, ticker), spread over the state store's partitions, so no
    single entry grows with the number of tickers a run delivers.
    """
    checked = rejection_reason(landed)
    return checked.groupBy("run_id", "ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def roll_up_runs(counts: DataFrame) -> DataFrame:
    """One row per run from its per-ticker counts."""
    return counts.groupBy("run_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_tickers"),
        F.sum("n_rejected").alias("n_rejected"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


def run_progress_view(landed: DataFrame) -> DataFrame:
    """Rows, tickers, rejected rows and landing span per fetch run (batch form)."""
    return roll_up_runs(run_ticker_counts(landed))


def _start(changes: DataFrame, table_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Keep each micro-batch's changed rows in a folder of their own, which a repeated batch replaces."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    writer = changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_stateful(changes.sparkSession, writer)


def _current(spark: SparkSession, table_path: str, schema: str, *keys: str) -> DataFrame:
    """The last row written for every key."""
    changes = spark.read.schema(f"{schema}, batch_id long").parquet(table_path)
    values = [name for name in changes.columns if name not in (*keys, "batch_id")]
    last = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("last"))
    return last.select(*keys, "last.*")


def read_latest_close(spark: SparkSession, table_path: str) -> DataFrame:
    """Latest bar date and close per ticker, as far as the stream has come."""
    return _current(spark, table_path, LATEST_CLOSE, "ticker")


def read_run_progress(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per fetch run, as far as the stream has come."""
    return roll_up_runs(_current(spark, table_path, RUN_TICKER_COUNTS, "run_id", "ticker"))


def start_latest_close_stream(
    spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
    max_files_per_trigger: int = 1_000, available_now: bool = True,
) -> StreamingQuery:
    view = latest_close_view(landed_stream(spark, landing_dir, max_files_per_trigger))
    return _start(view, table_path, checkpoint, available_now)


def start_run_progress_stream(
    spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
    max_files_per_trigger: int = 1_000, available_now: bool = True,
) -> StreamingQuery:
    view = run_ticker_counts(landed_stream(spark, landing_dir, max_files_per_trigger))
    return _start(view, table_path, checkpoint, available_now)
