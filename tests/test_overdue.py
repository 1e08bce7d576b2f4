"""Overdue symbols, with landed files and runs made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from barlake import schemas
from barlake.streaming.overdue import landing_spans, read_overdue, start_overdue_stream


def _at(hour, minute=0, day=1):
    return dt.datetime(2024, 5, day, hour, minute, tzinfo=dt.timezone.utc)


def _land(spark, folder, *rows):
    bars = [(ticker, "n/a", 1.0, 1.0, 1.0, 1.0, 1.0, 1, run, time) for run, ticker, time in rows]
    spark.createDataFrame(bars, schemas.LANDED).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, folder, run, started):
    row = [(run, 7, started.date(), "manual", started, None)]
    spark.createDataFrame(row, schemas.FETCH_RUNS).coalesce(1).write.mode("append").parquet(folder)


def test_each_overdue_symbol_is_reported_once(spark, scratch):
    landing, runs, table, checkpoint = (f"{scratch}/{name}" for name in ("landing", "runs", "table", "checkpoint"))
    watch = spark.createDataFrame([(7, 1, " ab\t", _at(0)), (7, 2, "CD", _at(0)), (7, 3, "cd", _at(0)), (7, 4, "", _at(0))], schemas.WATCH_SYMBOLS)

    def follow():
        start_overdue_stream(spark, landing, runs, watch, table, checkpoint, delay="0 seconds", max_files_per_trigger=1).awaitTermination()
        return sorted((r["run_id"], r["ticker"]) for r in read_overdue(spark, table).collect())

    _run(spark, runs, 1, _at(8))
    _run(spark, runs, 2, _at(10))
    _land(spark, landing, (1, "AB", _at(9)), (1, "OFF", _at(8)))  # at the deadline itself, and off the list
    assert follow() == []
    _land(spark, landing, (1, "CD", _at(9, 1)), (1, "CD", _at(9, 1)))  # a minute late
    assert follow() == [(1, "CD")]

    _run(spark, runs, 3, _at(8, day=2))  # known only after a restart
    _land(spark, landing, (3, "CD", _at(8, 30, day=2)), (1, "CD", _at(8, 31, day=2)))
    assert follow() == [(1, "CD"), (2, "AB"), (2, "CD")]  # run 2 landed nothing at all
    _land(spark, landing, (9, "AB", _at(12, day=3)))
    assert follow() == [(1, "CD"), (2, "AB"), (2, "CD"), (3, "AB")]
    assert {r["deadline"] for r in read_overdue(spark, table).where("run_id = 3").collect()} == {dt.datetime(2024, 5, 2, 9)}


def test_a_delivered_history_reaches_the_state_as_few_rows(spark):
    bars = spark.range(0, 5000, 1, 2).selectExpr("id % 2 AS run_id", "'AB' AS ticker", "timestamp_seconds(id) AS fetched_at")
    spans = landing_spans(bars)
    assert spans.count() <= 4
    found = spans.groupBy("run_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    assert {r["run_id"]: (r["first"], r["last"]) for r in found.collect()} == {
        row["run_id"]: (row["first"], row["last"])
        for row in bars.groupBy("run_id").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")).collect()
    }
