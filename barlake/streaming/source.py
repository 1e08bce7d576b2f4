"""Landed vendor bars read as a stream of Parquet files, and how streams that keep state start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barlake import schemas


def landed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1_000) -> DataFrame:
    """New Parquet files in ``landing_dir``, oldest first, as a streaming DataFrame.

    The schema is declared, so a drifting file fails instead of widening the
    stream; at most ``max_files_per_trigger`` files make one micro-batch.
    """
    return (
        spark.readStream.schema(schemas.LANDED)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def start_stateful(spark: SparkSession, writer: DataStreamWriter, settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start ``writer`` with at most two partitions of state per core, and with further ``settings``.

    Every partition opens and saves a store of its own in every micro-batch, which takes longer than the small
    states here take to update.  A started stream keeps its settings, and a restarted one its number of partitions.
    """
    partitions = "spark.sql.shuffle.partitions"
    most = min(int(spark.conf.get(partitions)), 2 * spark.sparkContext.defaultParallelism)
    chosen = {partitions: str(most)} | (settings or {})
    before = {name: spark.conf.get(name) for name in chosen}
    try:
        for name, value in chosen.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
