"""Jobs that write: replays, merges, incremental refreshes and the full refresh."""

import datetime as dt
import os

import pytest

from barlake import schemas
from barlake.operators import layers
from barlake.plans import incremental, refresh
from barlake.plans.refresh import LayerPaths
from barlake.sources import open_landing, read_layer
from tests.landed_rows import landed

AT = "2027-01-10 00:00:00"


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _materialise(spark, df):
    """The rows of ``df`` as they are now, independent of the files behind it."""
    return spark.createDataFrame(df.collect(), df.schema)


@pytest.fixture(scope="module")
def landing(spark, data_root):
    return open_landing(spark, os.path.join(data_root, "odd"))


def test_daily_refresh_reports_layers_and_is_repeatable(spark, landing, scratch):
    paths = LayerPaths(scratch)
    first = {r["layer"]: r["n_rows"] for r in refresh.daily_refresh(spark, landing.bars, paths, AT).collect()}
    assert first["landed"] == landing.bars.count()
    assert first["silver"] == first["gold_daily"]
    assert spark.sql("SELECT count(*) FROM gold_monthly_aggregates").first()[0] == first["gold_monthly"]
    snapshot = _materialise(spark, read_layer(spark, paths.gold_daily, schemas.GOLD_DAILY))
    second = {r["layer"]: r["n_rows"] for r in refresh.daily_refresh(spark, landing.bars, paths, AT).collect()}
    assert first == second
    assert _same(read_layer(spark, paths.gold_daily, schemas.GOLD_DAILY), snapshot)


def test_counts_observed_while_writing(spark, landing, scratch):
    counts = refresh.build_silver_table(landing.bars, f"{scratch}/silver", AT)
    assert counts["read"] == landing.bars.count()
    assert counts["written"] == layers.silver(landing.bars, AT).count()


def test_refresh_stopped_part_way_and_restarted_gives_the_same_tables(spark, landing, scratch):
    clean_run = LayerPaths(f"{scratch}/clean")
    refresh.daily_refresh(spark, landing.bars, clean_run, AT).collect()
    restarted = LayerPaths(f"{scratch}/restarted")
    # The first attempt stops after quarantine and silver are written.
    refresh.build_quarantine_table(landing.bars, restarted.quarantine)
    refresh.build_silver_table(landing.bars, restarted.silver, AT)
    refresh.daily_refresh(spark, landing.bars, restarted, AT).collect()
    for path, schema in (
        ("silver", schemas.SILVER),
        ("gold_daily", schemas.GOLD_DAILY),
        ("gold_monthly", schemas.GOLD_MONTHLY),
        ("quarantine", schemas.QUARANTINE),
    ):
        a = read_layer(spark, getattr(clean_run, path), schema)
        b = read_layer(spark, getattr(restarted, path), schema)
        assert _same(a, b), path


def test_watchlist_copies_count_once(spark):
    from barlake.operators import quality
    from tests.landed_rows import landed

    # A made-up watch-list whose second position was stored twice.
    watch = spark.createDataFrame(
        [(7, 1, "AA", None), (7, 2, " bb", None), (7, 2, " bb", None), (7, 3, "", None), (7, 4, "aa", None)],
        schemas.WATCH_SYMBOLS,
    )
    bars = landed(spark, [("AA", "2024-01-02", 1, 1, 1, 1, 1)])
    (row,) = quality.watchlist_coverage(watch, bars).collect()
    assert (row["n_entries"], row["n_blank"], row["n_symbols"], row["n_repeated"], row["n_unknown"]) == (4, 1, 2, 1, 1)
