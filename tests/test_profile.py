"""Stored column profiles against exact counts and ranks."""

import os

import duckdb
import pytest

from barlake import jobs, schemas

MEASURED = ("open", "high", "low", "close", "adj_close", "volume")


def _exact(root, scope, name, kind):
    """Rows, nulls, NaNs, distinct values and the sorted usable numbers of a column."""
    rows = f"SELECT {name} AS v FROM '{root}/vendor_bars.parquet'" + ("" if scope == "all" else f" WHERE run_id = {scope}")
    nan = "isnan(v)" if kind == "double" else "false"
    counts = f"SELECT count(*), count(*) - count(v), count(*) FILTER ({nan}), count(DISTINCT v) FROM ({rows})"
    numbers = f"SELECT CAST(v AS DOUBLE) FROM ({rows}) WHERE v IS NOT NULL AND NOT {nan} ORDER BY 1"
    return *duckdb.sql(counts).fetchall()[0], [n for n, in duckdb.sql(numbers).fetchall()] if name in MEASURED else []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_are_close_to_exact(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    kinds = {field.name: field.dataType.simpleString() for field in schemas.LANDED.fields}
    found = jobs.landing_profile(spark, root).collect()
    runs = {r["scope"] for r in found}
    assert "all" in runs and len(found) == 10 * len(runs)
    for r in found:
        rows, nulls, nans, distinct, numbers = _exact(root, r["scope"], r["column_name"], kinds[r["column_name"]])
        assert (r["n_rows"], r["n_null"], r["n_nan"]) == (rows, nulls, nans)
        assert abs(r["approx_distinct"] - distinct) <= 0.05 * distinct + 1
        if not numbers:
            assert r["approx_median"] is None
            continue
        ranks = [n for n, value in enumerate(numbers, 1) if value == r["approx_median"]]
        assert ranks and ranks[0] - len(numbers) / 2 <= 0.02 * len(numbers) + 1 and len(numbers) / 2 - ranks[-1] <= 0.02 * len(numbers) + 1


def test_known_runs_are_not_read_again(spark, data_root, scratch, monkeypatch):
    root = os.path.join(data_root, "sf0.001")
    counts = ["scope", "column_name", "n_rows", "n_null", "n_nan", "approx_distinct"]  # medians of merged sketches may vary a little
    first = jobs.landing_profile(spark, root, scratch).select(counts).collect()
    monkeypatch.delattr(jobs.profile, "run_profiles")
    assert sorted(jobs.landing_profile(spark, root, scratch).select(counts).collect()) == sorted(first)
