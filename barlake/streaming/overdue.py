"""Symbols that a fetch run has not delivered in time, reported while rows land.

Runs and landed rows are read as streams.  Each symbol of a run waits in the
state store with a timer of its own, so neither a large run nor a busy symbol
burdens one task.  A delivery in time ends the wait; a timer that goes off
reports the symbol.  Either way its state is gone afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from barlake import schemas
from barlake.operators.ingest import watchlist_symbols
from barlake.streaming.source import landed_stream, start_stateful

OVERDUE = "run_id long, ticker string, deadline timestamp"

_STORE = "spark.sql.streaming.stateStore.providerClass"
_TIMED_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class _Waiting(StatefulProcessor):
    """One symbol of one run.  Times are microseconds; -1 stands for not known (yet)."""

    def __init__(self, keep_micros: int):
        self.keep = keep_micros

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("times", "deadline long, landed long")

    def _due(self, deadline: int, landed: int) -> int:
        """When the symbol's timer goes off, in milliseconds."""
        # A row that comes before its run is known, or without one, is kept for a while.
        return (deadline if deadline >= 0 else landed + self.keep) // 1000 + 1

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        deadline, landed = known = self.state.get() or (-1, -1)
        for row in rows:
            deadline = max(deadline, row["deadline"])
            if row["landed"] >= 0:
                landed = row["landed"] if landed < 0 else min(landed, row["landed"])
        in_time = 0 <= landed <= deadline
        if known != (-1, -1) and (in_time or (deadline, landed) != known):
            self.handle.deleteTimer(self._due(*known))
            self.state.clear()
        if not in_time and (deadline, landed) != known:
            self.state.update((deadline, landed))
            self.handle.registerTimer(self._due(deadline, landed))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        deadline, _ = self.state.get() or (-1, -1)
        self.state.clear()
        if deadline >= 0:
            yield Row(run_id=key[0], ticker=key[1], deadline=deadline)

    def close(self) -> None:
        pass


def landing_spans(landed: DataFrame) -> DataFrame:
    """``(run_id, ticker, first, last)``: when a symbol's rows landed, many of them combined into one.

    Rows reach the state one by one, while a run delivers a symbol's whole history at the same time.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times = pa.Table.from_batches([batch]).group_by(["run_id", "ticker"], use_threads=False).aggregate(
                [("fetched_at", "min"), ("fetched_at", "max")]
            )
            spans = times.select(["run_id", "ticker", "fetched_at_min", "fetched_at_max"])
            yield from spans.rename_columns(["run_id", "ticker", "first", "last"]).to_batches()

    return landed.select("run_id", "ticker", "fetched_at").mapInArrow(
        each, "run_id long, ticker string, first timestamp, last timestamp"
    )


def overdue_symbols(landed: DataFrame, runs: DataFrame, watch: DataFrame, minutes: int, delay: str) -> DataFrame:
    """``(run_id, ticker, deadline)`` of what has not landed ``minutes`` after its run started.

    ``landed`` and ``runs`` are streams, ``watch`` is a table.  Time goes by the
    latest landing less ``delay``, by which files may come out of order.
    """
    unknown, micros = F.lit(-1).cast("long"), lambda name: F.unix_micros(name)
    rows = landing_spans(landed).withWatermark("last", delay).select(
        "run_id", "ticker", F.col("last").alias("time"), unknown.alias("deadline"), F.coalesce(micros("first"), unknown).alias("landed")
    )
    due = runs.withColumn("deadline", F.col("started_at") + F.make_dt_interval(mins=F.lit(minutes)))
    awaited = due.join(watchlist_symbols(watch), "watchlist_id").select(
        "run_id", "ticker", F.col("deadline").alias("time"), micros("deadline").alias("deadline"), unknown.alias("landed")
    )
    waiting = _Waiting(keep_micros=2 * minutes * 60_000_000)
    overdue = rows.union(awaited).groupBy("run_id", "ticker").transformWithState(
        waiting, outputStructType="run_id long, ticker string, deadline long", outputMode="append", timeMode="eventTime"
    )
    return overdue.withColumn("deadline", F.timestamp_micros("deadline"))


def start_overdue_stream(
    spark: SparkSession, landing_dir: str, runs_dir: str, watch: DataFrame, table_path: str, checkpoint: str,
    minutes: int = 60, delay: str = "10 minutes", max_files_per_trigger: int = 1_000, available_now: bool = True,
) -> StreamingQuery:
    """Report overdue symbols at ``table_path``, a folder per micro-batch, which a repeated batch replaces."""
    runs = spark.readStream.schema(schemas.FETCH_RUNS).parquet(runs_dir)
    found = overdue_symbols(landed_stream(spark, landing_dir, max_files_per_trigger), runs, watch, minutes, delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    writer = found.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_stateful(spark, writer, {_STORE: _TIMED_STORE})  # timers need this store


def read_overdue(spark: SparkSession, table_path: str) -> DataFrame:
    """All symbols reported so far."""
    return spark.read.schema(f"{OVERDUE}, batch_id long").parquet(table_path).drop("batch_id")
