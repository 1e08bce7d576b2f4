"""A warehouse whose tables change together."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import layers
from barlake.operators.indicators import to_gold_daily
from barlake.plans.versioned import TABLES, VersionedWarehouse, buckets_for

AT = "2027-01-10 00:00:00"


def _landed(spark, closes, ticker="0417"):
    """One bar a day; the prices are made up for the test."""
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=n)).isoformat() for n in range(len(closes))]
    rows = [(ticker, day, c, c, c, c, c, 10, 1, dt.datetime(2027, 1, 1)) for day, c in zip(days, closes)]
    return spark.createDataFrame(rows, schemas.LANDED)


@pytest.fixture()
def house(spark, scratch):
    found = VersionedWarehouse(spark, scratch, f"bars_{uuid.uuid4().hex[:8]}", buckets=3)
    found.create()
    return found


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _assert_shows(house, landed):
    for table, build in (("silver", layers.silver), ("gold_daily", layers.gold_daily), ("gold_monthly", layers.gold_monthly)):
        assert _same(house.table(table), build(landed, AT))


def test_readers_get_one_version_at_all_times(spark, house):
    old, new = _landed(spark, [1.0, 2.0, 3.0]), _landed(spark, [1.0, 2.5, 3.0, 4.0])
    assert house.published_version() is None
    house.refresh(old, 1, AT)
    _assert_shows(house, old)

    house.build_silver(new, 2, AT)  # the refresh stops here
    _assert_shows(house, old)
    with pytest.raises(ValueError, match="not stored whole"):
        house.publish(2)

    house.refresh(new, 2, AT)
    _assert_shows(house, new)
    assert house.versions() == [1, 2] and house.table("silver").first()["ticker"] == "0417"

    house.publish(1)
    _assert_shows(house, old)
    with pytest.raises(ValueError, match="being read"):
        house.build_silver(new, 1, AT)

    house.build_silver(new, 2, AT)  # stopped again: the gold of the earlier attempt must not count
    assert house.versions() == [1]
    house.refresh(new, 2, AT)
    house.remove(1)
    assert house.versions() == [2]
    _assert_shows(house, new)


def test_gold_is_built_from_stored_silver_without_a_shuffle(spark, house):
    house.build_silver(_landed(spark, [1.0, 2.0]), 1, AT)
    plan = to_gold_daily(house.stored("silver", 1))._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Exchange" not in plan and "Bucketed: true" in plan


def test_an_empty_landing_zone_gives_empty_tables(spark, house):
    house.refresh(_landed(spark, [1.0]).where(F.lit(False)), 1, AT)
    assert all(house.table(table).count() == 0 for table in TABLES)


def test_buckets_grow_with_the_landed_rows(spark):
    landed = _landed(spark, [1.0] * 100)
    assert buckets_for(landed) == 8
    assert buckets_for(landed, rows=3) == 34
