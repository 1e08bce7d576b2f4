"""Merging a run by its changes, against a full rebuild."""

import datetime as dt
import os

from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import layers
from barlake.plans import change_feed
from barlake.plans.refresh import LayerPaths
from barlake.sources.layers import read_layer

AT = "2027-01-10 00:00:00"


def _landed(spark, bars):
    """Landed rows of ``(ticker, day, close, run_id)``; prices and days are made up for the test."""
    day = lambda n: (dt.date(2019, 1, 1) + dt.timedelta(days=n)).isoformat()
    rows = [(t, day(n), c, c + 1, c - 1, c, c, 100 + run, run, dt.datetime(2027, 1, 1)) for t, n, c, run in bars]
    return spark.createDataFrame(rows, schemas.LANDED)


def _history(ticker, days, run=1):
    return [(ticker, n, 50.0 + (n * 7919 % 31), run) for n in days]


def _assert_rebuilt(spark, landed, paths):
    for path, schema, rebuilt in (
        (paths.silver, schemas.SILVER, layers.silver), (paths.gold_daily, schemas.GOLD_DAILY, layers.gold_daily),
        (paths.gold_monthly, schemas.GOLD_MONTHLY, layers.gold_monthly),
    ):
        stored, want = read_layer(spark, path, schema), rebuilt(landed, AT)
        assert stored.exceptAll(want).isEmpty() and want.exceptAll(stored).isEmpty()


def _files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def test_a_new_day_and_an_old_revision_equal_a_rebuild(spark, scratch):
    days = [n for n in range(0, 900, 2) if n % 10]
    old = _history("0417", days) + _history("AB.C", days) + _history("OLD", range(40))
    runs = {
        2: [("0417", 901, 60.0, 2)],
        3: [("AB.C", 372, 71.0, 3), ("NEW", 5, 9.0, 3), ("OLD", 3, 50.0 + (3 * 7919 % 31), 1)],  # revised, first and redelivered
    }
    paths = LayerPaths(scratch)
    change_feed.build_layers(spark, _landed(spark, old), paths, AT)
    before, landed = _files(paths.gold_daily), list(old)

    landed += runs[2]
    feed = change_feed.deliver_changes(spark, _landed(spark, landed), 2, paths, AT)
    assert [(r["ticker"], r["date"], r["change"]) for r in feed.collect()] == [("0417", dt.date(2021, 6, 20), "inserted")]
    _assert_rebuilt(spark, _landed(spark, landed), paths)
    gone = before - _files(paths.gold_daily)
    assert gone and all("ticker=0417/year=2021" in name for name in gone)  # no other year was written again

    landed += runs[3]
    feed = change_feed.deliver_changes(spark, _landed(spark, landed), 3, paths, AT)
    changes = {(r["ticker"], r["change"]): r["n"] for r in feed.groupBy("ticker", "change").agg(F.count("*").alias("n")).collect()}
    assert changes == {("AB.C", "updated"): 31, ("NEW", "inserted"): 1}  # the bar and the 30 that look back on it
    _assert_rebuilt(spark, _landed(spark, landed), paths)

    again = change_feed.deliver_changes(spark, _landed(spark, landed), 3, paths, AT)
    assert again.exceptAll(feed).isEmpty() and again.count() == 32


def test_a_stop_between_feed_and_merge_loses_nothing(spark, scratch, monkeypatch):
    landed = _history("ABCD", range(50)) + [("ABCD", 50, 3.0, 2)]
    paths = LayerPaths(scratch)
    change_feed.build_layers(spark, _landed(spark, landed[:-1]), paths, AT)

    def stop(rows, path):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(change_feed, "_write_silver", stop)
        try:
            change_feed.deliver_changes(spark, _landed(spark, landed), 2, paths, AT)
        except InterruptedError:
            pass
    assert change_feed.deliver_changes(spark, _landed(spark, landed), 2, paths, AT).count() == 1
    _assert_rebuilt(spark, _landed(spark, landed), paths)


def test_a_run_without_changes_has_an_empty_feed(spark, scratch):
    landed = _landed(spark, _history("ABCD", range(20)))
    paths = LayerPaths(scratch)
    change_feed.build_layers(spark, landed, paths, AT)
    again = landed.unionByName(landed.withColumn("run_id", F.lit(2).cast("long")))
    assert change_feed.deliver_changes(spark, again, 2, paths, AT).count() == 0
    assert change_feed.deliver_changes(spark, again, 99, paths, AT).count() == 0
    _assert_rebuilt(spark, landed, paths)
