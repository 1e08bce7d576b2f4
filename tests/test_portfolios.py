"""Watch-lists as portfolios and as warehouses of their own; all rows are made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from barlake import jobs, schemas
from barlake.operators import portfolios


def _watch(spark, rows):
    at = lambda text: dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(w, n, s, at(added)) for n, (w, s, added) in enumerate(rows)], schemas.WATCH_SYMBOLS)


def test_portfolio_holds_what_was_listed_before_the_month(spark):
    closes = [
        ("AA", "2024-01-30", 7.0), ("AA", "2024-01-31", 10.0), ("AA", "2024-02-29", 20.0), ("AA", "2024-03-28", 10.0),
        ("BB", "2024-01-31", 10.0), ("BB", "2024-02-29", 10.0), ("BB", "2024-03-28", 20.0),
        ("CC", "2024-01-31", 1.0), ("CC", "2024-03-28", 9.0),  # no bar in February: never held
        ("ZZ", "2024-02-29", 0.0), ("ZZ", "2024-03-28", 5.0),
    ]
    silver = spark.createDataFrame(closes, "ticker string, date string, close double").selectExpr("ticker", "date(date) date", "close")
    watch = _watch(spark, [
        (1, "aa ", "2024-01-01"), (1, "AA", "2024-03-02"), (1, "BB", "2024-02-01"), (1, "CC", "2024-01-01"),
        (1, " ", "2024-01-01"), (1, "ZZ", "2024-01-01"), (2, "BB", "2024-03-01"),
    ])
    found = portfolios.watchlist_portfolios(silver, watch, "BB").orderBy("month_start").collect()
    assert [tuple(row) for row in found] == [
        (1, dt.date(2024, 2, 1), 1, 1.0, 0.0, 200.0), (1, dt.date(2024, 3, 1), 2, 0.25, 1.0, 250.0),
    ]


def _covariances(returns, weights):
    centred = returns - returns.mean(axis=1, keepdims=True)
    return centred @ (weights @ centred), ((weights @ centred) ** 2).sum()


@pytest.mark.parametrize("symbols, days, restless", [(2, 5, 1), (30, 250, 1), (80, 40, 1), (40, 250, 1e6)])
def test_no_symbol_would_lower_the_least_variance(symbols, days, restless):
    rng = np.random.default_rng(symbols)
    returns = rng.normal(size=(symbols, days)) * rng.uniform(0.01, 0.05, (symbols, 1)) + 0.01 * rng.normal(size=days)
    returns[0] *= restless
    returns[-1] = returns[1]  # the same symbol twice
    weights = portfolios.least_variance(returns - returns.mean(axis=1, keepdims=True))
    shared, variance = _covariances(returns, weights)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-12)
    assert (shared >= 0.9995 * variance - 1e-12).all()


def test_division_of_a_list_too_long_for_one_task(spark):
    """With three symbols at once, the best division among 12 takes several rounds."""
    rng = np.random.default_rng(4)
    returns = rng.normal(size=(12, 60)) * np.linspace(0.01, 0.02, 12)[:, None]
    day = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(60)]
    rows = [(f"S{s:02}", day[d], float(returns[s, d])) for s in range(12) for d in range(60)]
    rows += [("FEW", d, 0.0) for d in day[:20]] + [("FLAT", d, 0.0) for d in day]
    silver = spark.createDataFrame(rows, "ticker string, date date, daily_return double")
    watch = _watch(spark, [(1, f"s{s:02}", "2024-01-01") for s in range(12)] + [(1, "FEW", "2024-01-01"), (2, "S03", "2024-01-01")]
                   + [(3, "FLAT", "2024-01-01"), (3, "S01", "2024-01-01"), (4, "FEW", "2024-01-01")])
    found = portfolios.minimum_variance_weights(silver, watch, at_once=3).orderBy("watchlist_id", "ticker").toPandas()
    first = found[found.watchlist_id == 1]
    assert list(first.ticker) == [f"S{s:02}" for s in range(12)]
    shared, variance = _covariances(returns, first.weight.to_numpy())
    assert first.weight.sum() == pytest.approx(1, abs=1e-9) and (shared >= 0.9995 * variance).all()
    assert first.portfolio_volatility.to_numpy() == pytest.approx(np.sqrt(variance / 59))
    assert found[found.watchlist_id > 1][["watchlist_id", "ticker", "weight"]].values.tolist() == [[2, "S03", 1.0], [3, "FLAT", 1.0], [3, "S01", 0.0]]


def test_weights_over_the_landed_tables(spark, sf_small, odd_dir):
    for root in (sf_small, odd_dir):
        found = jobs.minimum_variance_weights(spark, root).toPandas()
        assert len(found) and found.weight.min() >= 0
        assert np.allclose(found.groupby("watchlist_id").weight.sum(), 1, atol=1e-9)


def test_reports_read_one_watch_lists_warehouse(spark, sf_tiny, scratch):
    states = jobs.watchlist_warehouses(spark, sf_tiny, out=scratch).where("clean_bars > 0").collect()
    one = min(row["watchlist_id"] for row in states)
    latest = jobs.latest_close(spark, sf_tiny, warehouse=scratch, watchlist=one).select("ticker", "latest_date").collect()
    assert {(r["ticker"], r["latest_date"]) for r in states if r["watchlist_id"] == one} == {tuple(r) for r in latest} != set()
