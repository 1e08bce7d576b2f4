"""Tables whose folders are shared by several tickers stay right when one of these changes."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barlake import jobs, schemas
from barlake.operators import layers
from barlake.plans import change_feed
from barlake.plans.refresh import LayerPaths
from barlake.sources.layers import read_layer, ticker_group
from barlake.streaming.layers import LayerStream, StreamPaths

AT = "2027-01-10 00:00:00"


@pytest.fixture(scope="module")
def neighbours(spark):
    """Two tickers of one group."""
    tickers = spark.range(3_000).select(F.format_string("T%04d", "id").alias("ticker"))
    shared = tickers.groupBy(ticker_group()).agg(F.sort_array(F.collect_list("ticker")).alias("tickers"))
    return shared.where(F.size("tickers") > 1).orderBy("tickers").first()["tickers"][:2]


def _landed(spark, ticker, days, run):
    """Landed rows with prices and days made up for the test."""
    day = lambda n: (dt.date(2019, 12, 1) + dt.timedelta(days=n)).isoformat()
    rows = [(ticker, day(n), 9.0 + n % 7, 10.0 + n % 7, 8.0, 9.0 + n % 5, 9.0 + n % 5, 100 + run, run, dt.datetime(2027, 1, run)) for n in days]
    return spark.createDataFrame(rows, schemas.LANDED)


def _assert_rebuilt(spark, landed, paths):
    for path, schema, rebuilt in (
        (paths.silver, schemas.SILVER, layers.silver), (paths.gold_daily, schemas.GOLD_DAILY, layers.gold_daily),
        (paths.gold_monthly, schemas.GOLD_MONTHLY, layers.gold_monthly),
    ):
        assert len([name for name in os.listdir(path) if "=" in name]) == 1
        stored, want = (rows.drop("ingestion_timestamp") for rows in (read_layer(spark, path, schema), rebuilt(landed, AT)))
        assert stored.exceptAll(want).isEmpty() and want.exceptAll(stored).isEmpty()


def test_a_batch_keeps_the_other_tickers_of_a_group(spark, scratch, neighbours):
    first, second = neighbours
    old = _landed(spark, first, range(60), 1).unionByName(_landed(spark, second, range(50), 1))
    new = _landed(spark, second, [20, 70], 2)
    stream = LayerStream(StreamPaths(scratch))
    stream(old, 0)
    stream(new, 1)
    _assert_rebuilt(spark, old.unionByName(new), stream.paths)


def test_a_merged_run_keeps_the_other_tickers_of_a_group(spark, scratch, neighbours):
    first, second = neighbours
    old = _landed(spark, first, range(60), 1).unionByName(_landed(spark, second, range(50), 1))
    landed, paths = old.unionByName(_landed(spark, second, [20, 70], 2)), LayerPaths(scratch)
    change_feed.build_layers(spark, old, paths, AT, change_feed.GROUPS)
    feed = change_feed.deliver_changes(spark, landed, 2, paths, AT, change_feed.GROUPS)
    assert {r["ticker"] for r in feed.collect()} == {second}
    _assert_rebuilt(spark, landed, paths)


def test_a_refresh_by_symbol_has_one_folder_per_symbol(spark, sf_tiny, scratch, monkeypatch):
    paths = LayerPaths(scratch)
    monkeypatch.setattr(jobs, "_paths", lambda *_: paths)
    jobs.incremental_gold_refresh(spark, sf_tiny)
    folders = [folder for folder, _, names in os.walk(paths.silver) if any(name.endswith(".parquet") for name in names)]
    assert len(folders) == read_layer(spark, paths.silver, schemas.SILVER).select("ticker").distinct().count()
