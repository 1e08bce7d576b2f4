"""Whole jobs over a landing folder small enough to work out by hand; all rows are made up for the test."""

import datetime as dt

import pytest

from barlake import jobs, schemas
from tests.landed_rows import landed

JAN, FEB = dt.date(2024, 1, 31), dt.date(2024, 2, 1)


def _at(day):
    return dt.datetime(2024, 2, day, 12, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Run 2 revises a bar of AA, whose prices are halved by adjustment, and breaks BB."""
    folder = str(tmp_path_factory.mktemp("landing"))
    landed(spark, [
        ("AA", "2024-01-31", 100, 110, 90, 100, 10, 50, 1, _at(5)), ("AA", "2024-02-01", 100, 120, 100, 120, 10, 60, 1, _at(5)),
        ("BB", "2024-02-01", 8, 8, 8, 8, 5, 8, 1, _at(5)),
        ("AA", "2024-02-01", 120, 130, 120, 130, 20, 65, 2, _at(6)), ("BB", "n/a", 8, 8, 8, 8, 5, 8, 2, _at(6)),
    ]).write.parquet(f"{folder}/vendor_bars.parquet")
    runs = [(n, 7, dt.date(2024, 2, 4 + n), "schedule", _at(4 + n), _at(4 + n)) for n in (1, 2)]
    spark.createDataFrame(runs, schemas.FETCH_RUNS).write.parquet(f"{folder}/fetch_runs.parquet")
    watch = [(7, 1, "aa ", _at(1)), (7, 2, "BB", _at(1)), (7, 3, "AA", _at(1)), (7, 4, "ZZ", _at(1))]
    spark.createDataFrame(watch, schemas.WATCH_SYMBOLS).write.parquet(f"{folder}/watch_symbols.parquet")
    return folder


def _rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns.split()).collect())


BARS = "ticker date open high low close volume"
CLEAN = [("AA", JAN, 50.0, 55.0, 45.0, 50.0, 10), ("AA", FEB, 60.0, 65.0, 60.0, 65.0, 20), ("BB", FEB, 8.0, 8.0, 8.0, 8.0, 5)]


def test_bars_of_a_watch_list(spark, root):
    assert _rows(jobs.watchlist_bars(spark, root), BARS) == CLEAN
    assert _rows(jobs.watchlist_bars(spark, root, watchlist=7, start="2024-02-01"), BARS) == CLEAN[1:]
    assert _rows(jobs.watchlist_bars(spark, root, end="2024-02-01"), BARS) == CLEAN[:1]


def test_status_of_every_run(spark, root):
    assert _rows(jobs.run_status_history(spark, root), "run_id ticker n_rows status") == [
        (1, "AA", 2, "ok"), (1, "BB", 1, "ok"), (1, "ZZ", 0, "empty"), (2, "AA", 1, "ok"), (2, "BB", 0, "error"), (2, "ZZ", 0, "empty"),
    ]


def test_bronze_of_one_run_and_of_all(spark, root):
    columns = "ticker date open high low close volume year month"
    revised, kept = ("AA", "2024-02-01", 60.0, 65.0, 60.0, 65.0, 20, 2024, 2), ("BB", "2024-02-01", 8.0, 8.0, 8.0, 8.0, 5, 2024, 2)
    assert _rows(jobs.build_bronze(spark, root), columns) == [revised]
    assert len(_rows(jobs.build_bronze(spark, root, run=1), columns)) == 3
    assert _rows(jobs.replay_runs_bronze(spark, root), columns) == [revised, kept]  # run 2 replaces the history of AA


def test_store_keeps_the_latest_delivery(spark, root):
    assert _rows(jobs.bar_upsert(spark, root), "ticker date close run_id") == [("AA", JAN, 50.0, 1), ("AA", FEB, 65.0, 2), ("BB", FEB, 8.0, 1)]


def test_gold_before_the_last_landing(spark, root):
    assert _rows(jobs.gold_as_of_landing(spark, root), "ticker date close ma_7") == [
        ("AA", JAN, 50.0, 50.0), ("AA", FEB, 60.0, 55.0), ("BB", FEB, 8.0, 8.0),
    ]


def test_small_reports(spark, root):
    assert [tuple(r)[:2] for r in jobs.preview_daily(spark, root).select("ticker", "date").collect()] == [row[:2] for row in CLEAN]
    assert tuple(jobs.date_bounds(spark, root).first()) == (JAN, FEB)
    found = jobs.monthly_return_report(spark, root, year=2024).drop("trading_days").collect()
    assert sorted(tuple(r)[-1] for r in found) == [0.0, 0.0, 8.33]
    assert _rows(jobs.layer_audit(spark, root), "layer n_rows") == [("gold_daily", 3), ("gold_monthly", 3), ("landed", 5), ("silver", 3)]
