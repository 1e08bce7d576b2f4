"""Publishing writes every report from one refresh, and again over the last one."""

import datetime as dt

from barlake import jobs

SELECTED = {"kpi_snapshot", "candlestick_series", "returns_series", "volatility_series", "monthly_return_matrix", "latest_signals"}


def _published(spark, root, out, **chosen):
    return {r["report"]: r["n_rows"] for r in jobs.publish_reports(spark, root, out, **chosen).collect()}


def test_reports_follow_the_selection(spark, sf_tiny, scratch):
    whole = _published(spark, sf_tiny, scratch, at="2024-01-01")
    assert len(whole) == 14 and SELECTED < set(whole) and min(whole.values()) > 0
    ticker = jobs.ticker_universe(spark, sf_tiny).first()["ticker"]
    one = _published(spark, sf_tiny, scratch, tickers=[ticker])
    assert {name for name in whole if one[name] != whole[name]} == SELECTED
    assert one["kpi_snapshot"] == 1
    assert {r["ticker"] for r in spark.read.parquet(f"{scratch}/reports/candlestick_series").collect()} == {ticker}
    stamps = spark.read.parquet(f"{scratch}/processed/silver").select("ingestion_timestamp").distinct().collect()
    assert len(stamps) == 1 and stamps[0][0] > dt.datetime(2024, 1, 2)
    none = _published(spark, sf_tiny, scratch, tickers=[])
    assert {name for name in none if none[name] == 0} == SELECTED
