"""Refresh the warehouse, then write every report and dashboard dataset from its gold tables.

All reports are built from the stored gold tables, so they agree with each
other and with anyone who queries those tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas
from barlake.operators import dashboard, reports
from barlake.plans.refresh import LayerPaths, daily_refresh
from barlake.sources.layers import concat_parts, read_layer, row_count


def market_reports(daily: DataFrame, monthly: DataFrame, year: int, as_of=None) -> dict[str, DataFrame]:
    """The reports over all tickers."""
    return {
        "preview_daily": reports.preview(daily),
        "latest_close": reports.latest_close(daily),
        "top_volatile": reports.top_volatile(daily, as_of),
        "monthly_return_report": reports.monthly_return_report(monthly, year),
        "quarterly_returns": reports.quarterly_returns(monthly, year),
        "signal_report": reports.signal_report(daily, as_of),
        "return_summary": reports.return_summary(daily, year),
        "volume_share": reports.volume_share(monthly, year),
    }


def dashboard_datasets(
    daily: DataFrame, monthly: DataFrame, tickers: Sequence[str] | None = None, start=None, end=None
) -> dict[str, DataFrame]:
    """The datasets behind the dashboard, for the chosen tickers and dates."""
    chosen = tickers, start, end
    return {
        "kpi_snapshot": dashboard.kpi_snapshot(daily, *chosen),
        "candlestick_series": dashboard.candlesticks(daily, *chosen),
        "returns_series": dashboard.returns_series(daily, *chosen),
        "volatility_series": dashboard.volatility_series(daily, *chosen),
        "monthly_return_matrix": dashboard.monthly_return_matrix(monthly, tickers),
        "latest_signals": dashboard.latest_signals(daily, *chosen),
    }


def publish_reports(
    spark: SparkSession, landed: DataFrame, paths: LayerPaths, at, year: int = 2025, as_of=None,
    tickers: Sequence[str] | None = None, start=None, end=None,
) -> DataFrame:
    """Refresh all layers under ``paths``, write the reports beside them, and count their rows.

    Each report replaces the one published before.  ``tickers``, ``start`` and
    ``end`` only affect the dashboard's datasets.
    """
    daily_refresh(spark, landed, paths, at)
    daily = read_layer(spark, paths.gold_daily, schemas.GOLD_DAILY)
    monthly = read_layer(spark, paths.gold_monthly, schemas.GOLD_MONTHLY)
    published = market_reports(daily, monthly, year, as_of) | dashboard_datasets(daily, monthly, tickers, start, end)
    counts = []
    for name, report in published.items():
        report.write.mode("overwrite").parquet(paths.report(name))
        counts.append(row_count(spark.read.schema(report.schema).parquet(paths.report(name)), "report", name))
    return concat_parts(counts)
