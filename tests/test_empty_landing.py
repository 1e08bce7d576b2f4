"""Every report job runs on an empty landing zone and returns no rows."""

import os

import pytest

from barlake import jobs, schemas

REPORTS = [
    "latest_close", "top_volatile", "monthly_return_report", "quarterly_returns", "quarterly_leaders",
    "signal_report", "return_summary", "volume_share", "monthly_volume_leaders",
    "monthly_volatility_leaders", "top_volatile_history", "stale_tickers", "ticker_universe",
    "latest_signals", "kpi_snapshot", "candlestick_series", "returns_series", "volatility_series",
    "monthly_return_matrix", "cumulative_returns", "market_breadth", "equal_weight_index",
    "daily_top_movers", "max_drawdown", "return_correlation", "benchmark_relative_returns",
    "beta_to_benchmark", "weekday_return_profile", "signal_transitions", "trend_state_spells",
    "signal_forward_returns", "long_moving_averages", "weekly_bars", "yearly_bars",
    "duplicate_bar_report", "revision_report", "ohlc_consistency_check", "missing_trading_days",
    "delivery_lag_stats", "monthly_volume_reconciliation", "split_events", "run_diff",
    "approx_active_tickers", "approx_return_quantiles", "approx_volume_heavy_hitters",
    "quarantine_bad_rows", "run_status_history", "watchlist_coverage",
]


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty-landing"))
    for name, schema in (
        ("vendor_bars", schemas.LANDED),
        ("fetch_runs", schemas.FETCH_RUNS),
        ("watch_symbols", schemas.WATCH_SYMBOLS),
    ):
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("name", REPORTS)
def test_job_on_empty_landing(spark, empty_root, name):
    assert getattr(jobs, name)(spark, empty_root).count() == 0


def test_bounds_of_nothing_are_null(spark, empty_root):
    row = jobs.date_bounds(spark, empty_root).first()
    assert row["min_date"] is None and row["max_date"] is None
