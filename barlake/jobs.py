"""Ready-to-run jobs: one function per query, taking ``(spark, root)``.

``root`` is a folder holding the landing tables (``vendor_bars.parquet``,
``fetch_runs.parquet``, ``watch_symbols.parquet``).  Each job opens them
with declared schemas and applies one operator with its default
parameters.  Reports read silver and gold from the committed snapshot of
the landed files (:mod:`barlake.plans.materialised`), built by the first
job that needs it; the ``build_*`` jobs and the refreshes derive and write
the layers themselves.  Jobs that must write (landing bronze, the refresh,
the bar store, streams) write below a fresh folder of the shared work area
named by the session (see :mod:`barlake.plans.workspace`).

Parameters that the operators take from "now" are pinned here so a job
gives the same answer every time it runs over the same tables:

* ``REFRESH_AT`` stamps ``ingestion_timestamp``;
* ``as_of`` defaults to the latest bar date in the data;
* ``REPORT_YEAR`` is the year of the yearly reports;
* dashboard selections cover every ticker and the whole date range.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the
landing tables; the test-suite runs both and compares them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from typing import TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import (
    alerts,
    analytics,
    clean,
    dashboard,
    forecast,
    holding,
    indicators,
    ingest,
    known,
    layers,
    portfolios,
    profile,
    quality,
    reports,
    resample,
    sketches,
    versions,
)
from barlake.operators.sqltext import trend_signal as _sql_signal
from barlake.plans import bronze as bronze_plan
from barlake.plans import change_feed, incremental, progress, publish, upsert, watchlists, withdraw, workspace
from barlake.plans import refresh as refresh_plan
from barlake.plans.materialised import MaterialisedLayers
from barlake.plans.refresh import LayerPaths
from barlake.plans.versioned import TABLES, VersionedWarehouse, buckets_for
from barlake.sources import open_landing, vendor_files
from barlake.sources.layers import read_layer, write_gold_daily, write_gold_monthly, write_silver
from barlake.sources.layers import recover_partition_column as recover_partitions
from barlake.sources.layers import register_gold as register_gold_tables

REFRESH_AT = "2027-01-10 00:00:00"
REPORT_YEAR = 2025
BENCHMARK = "QVZ"


class Warehouse:
    """The layers of one landing root.

    Silver and gold come from the materialised snapshot of the landed files
    (built once, then shared by every report); ``bars`` and the other
    landing tables are read directly.
    """

    def __init__(self, spark: SparkSession, root: str, at: str = REFRESH_AT):
        self.spark = spark
        self.root = root
        self.at = at
        self.landing = open_landing(spark, root)
        self._layers: MaterialisedLayers | None = None

    @property
    def bars(self) -> DataFrame:
        return self.landing.bars

    @property
    def layers(self) -> MaterialisedLayers:
        if self._layers is None:
            path = f"{self.root.rstrip('/')}/vendor_bars.parquet"
            self._layers = MaterialisedLayers(self.spark, self.bars, path, self.at)
        return self._layers

    def silver(self) -> DataFrame:
        return self.layers.silver()

    def gold_daily(self) -> DataFrame:
        return self.layers.gold_daily()

    def gold_monthly(self) -> DataFrame:
        return self.layers.gold_monthly()


class Choice(TypedDict, total=False):
    """What a report is about; by default every ticker and day of the landed files.

    ``warehouse`` is a folder that :func:`daily_refresh` keeps; its stored
    tables are then read instead, or those of one ``watchlist`` where
    :func:`watchlist_warehouses` keeps the folder.  ``start`` and ``end`` are the first and last day.
    """

    warehouse: str | None
    watchlist: int | None
    tickers: Sequence[str] | None
    start: str | None
    end: str | None


def _chosen(
    spark: SparkSession, root: str, layer: str, warehouse: str | None = None,
    tickers: Sequence[str] | None = None, start=None, end=None, watchlist: int | None = None,
) -> DataFrame:
    """The chosen rows of silver or a gold table.  Averages keep looking back beyond ``start``."""
    if watchlist is not None and not warehouse:
        raise ValueError("a watch-list's tables are read from the warehouse that holds them")
    if warehouse:
        folder = getattr(LayerPaths(warehouse.rstrip("/")), layer)
        own = "" if watchlist is None else f"/{watchlists.LIST.name}={watchlist}"
        rows = read_layer(spark, folder + own, getattr(schemas, layer.upper()))
    else:
        rows = getattr(Warehouse(spark, root), layer)()
    if layer != "gold_monthly":
        return dashboard.select_bars(rows, tickers, start, end)
    months = rows.withColumn("date", F.make_date("year", "month", F.lit(1)))
    first = None if start is None else F.trunc(F.lit(start).cast("date"), "month")
    return dashboard.select_bars(months, tickers, first, end).drop("date")


def _rel(sql: str) -> str:
    return f"({sql})"


SILVER_REL = _rel(layers.sql_with_at(layers.SILVER_SQL, REFRESH_AT))
GOLD_REL = _rel(layers.sql_with_at(layers.GOLD_DAILY_SQL, REFRESH_AT))
MONTHLY_REL = _rel(layers.sql_with_at(layers.GOLD_MONTHLY_SQL, REFRESH_AT))


# --- layers -----------------------------------------------------------------

BUILD_SILVER_SQL = layers.sql_with_at(layers.SILVER_SQL, REFRESH_AT)
BUILD_GOLD_DAILY_SQL = layers.sql_with_at(layers.GOLD_DAILY_SQL, REFRESH_AT)
BUILD_GOLD_MONTHLY_SQL = layers.sql_with_at(layers.GOLD_MONTHLY_SQL, REFRESH_AT)
QUARANTINE_BAD_ROWS_SQL = layers.QUARANTINE_SQL


def silver_bars(spark: SparkSession, root: str) -> DataFrame:
    """Silver derived from the landed bars in one plan (no write)."""
    return layers.silver(open_landing(spark, root).bars, REFRESH_AT)


def gold_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Gold daily derived from the landed bars in one plan (no write)."""
    return layers.gold_daily(open_landing(spark, root).bars, REFRESH_AT)


def gold_monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Gold monthly derived from the landed bars in one plan (no write)."""
    return layers.gold_monthly(open_landing(spark, root).bars, REFRESH_AT)


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows cleaning rejects, with the reason (no write)."""
    return clean.quarantine_bad_rows(Warehouse(spark, root).bars)


# --- reports ----------------------------------------------------------------

PREVIEW_DAILY_SQL = reports.PREVIEW_SQL.format(gold=GOLD_REL, n=10)
LATEST_CLOSE_SQL = reports.LATEST_CLOSE_SQL.format(gold=GOLD_REL)
TOP_VOLATILE_SQL = reports.TOP_VOLATILE_SQL.format(gold=GOLD_REL, days=30, k=5)
MONTHLY_RETURN_REPORT_SQL = reports.MONTHLY_RETURN_REPORT_SQL.format(monthly=MONTHLY_REL, year=REPORT_YEAR)
QUARTERLY_RETURNS_SQL = reports.QUARTERLY_RETURNS_SQL.format(monthly=MONTHLY_REL, year=REPORT_YEAR)
QUARTERLY_LEADERS_SQL = reports.QUARTERLY_LEADERS_SQL.format(monthly=MONTHLY_REL, year=REPORT_YEAR)
SIGNAL_REPORT_SQL = reports.SIGNAL_REPORT_SQL.format(gold=GOLD_REL, days=60)
RETURN_SUMMARY_SQL = reports.RETURN_SUMMARY_SQL.format(gold=GOLD_REL, year=REPORT_YEAR)
VOLUME_SHARE_SQL = reports.VOLUME_SHARE_SQL.format(monthly=MONTHLY_REL, year=REPORT_YEAR)
MONTHLY_VOLUME_LEADERS_SQL = reports.MONTHLY_VOLUME_LEADERS_SQL.format(monthly=MONTHLY_REL, k=5)
MONTHLY_VOLATILITY_LEADERS_SQL = reports.MONTHLY_VOLATILITY_LEADERS_SQL.format(monthly=MONTHLY_REL, k=5)
TOP_VOLATILE_HISTORY_SQL = reports.TOP_VOLATILE_HISTORY_SQL.format(gold=GOLD_REL, days=30, k=5)
STALE_TICKERS_SQL = reports.STALE_TICKERS_SQL.format(silver=SILVER_REL, days=10)


def preview_daily(spark: SparkSession, root: str, **choice: Unpack[Choice]) -> DataFrame:
    """First ten enriched bars by ticker and date."""
    return reports.preview(_chosen(spark, root, "gold_daily", **choice), 10)


def latest_close(spark: SparkSession, root: str, **choice: Unpack[Choice]) -> DataFrame:
    """Latest bar date and close per ticker."""
    return reports.latest_close(_chosen(spark, root, "gold_daily", **choice))


def top_volatile(spark: SparkSession, root: str, as_of=None, **choice: Unpack[Choice]) -> DataFrame:
    """Five most volatile tickers over the 30 days up to the latest bar."""
    return reports.top_volatile(_chosen(spark, root, "gold_daily", **choice), as_of, 30, 5)


def monthly_return_report(spark: SparkSession, root: str, year: int = REPORT_YEAR, **choice: Unpack[Choice]) -> DataFrame:
    """Monthly open-to-close returns in percent for the year."""
    return reports.monthly_return_report(_chosen(spark, root, "gold_monthly", **choice), year)


def quarterly_returns(spark: SparkSession, root: str, year: int = REPORT_YEAR, **choice: Unpack[Choice]) -> DataFrame:
    """Summed monthly returns per ticker and quarter for the year."""
    return reports.quarterly_returns(_chosen(spark, root, "gold_monthly", **choice), year)


def quarterly_leaders(spark: SparkSession, root: str, year: int = REPORT_YEAR, **choice: Unpack[Choice]) -> DataFrame:
    """Best ticker of each quarter of the year."""
    return reports.quarterly_leaders(_chosen(spark, root, "gold_monthly", **choice), year)


def signal_report(spark: SparkSession, root: str, as_of=None, **choice: Unpack[Choice]) -> DataFrame:
    """Bars of the last 60 days with their trend state."""
    return reports.signal_report(_chosen(spark, root, "gold_daily", **choice), as_of, 60)


def return_summary(spark: SparkSession, root: str, year: int = REPORT_YEAR, **choice: Unpack[Choice]) -> DataFrame:
    """Mean, best and worst daily return per ticker in the year."""
    return reports.return_summary(_chosen(spark, root, "gold_daily", **choice), year)


def volume_share(spark: SparkSession, root: str, year: int = REPORT_YEAR, **choice: Unpack[Choice]) -> DataFrame:
    """Monthly volume shares in the year."""
    tickers = choice.pop("tickers", None)  # shares are those of all volume, whoever is shown
    return dashboard.select_tickers(reports.volume_share(_chosen(spark, root, "gold_monthly", **choice), year), tickers)


def monthly_volume_leaders(spark: SparkSession, root: str, **choice: Unpack[Choice]) -> DataFrame:
    """Five largest tickers by volume in every month."""
    tickers = choice.pop("tickers", None)
    return dashboard.select_tickers(reports.monthly_volume_leaders(_chosen(spark, root, "gold_monthly", **choice), 5), tickers)


def monthly_volatility_leaders(spark: SparkSession, root: str, **choice: Unpack[Choice]) -> DataFrame:
    """Five most volatile tickers in every month."""
    return reports.monthly_volatility_leaders(_chosen(spark, root, "gold_monthly", **choice), 5)


def top_volatile_history(spark: SparkSession, root: str, **choice: Unpack[Choice]) -> DataFrame:
    """The top-volatility ranking replayed for every market day of the history."""
    return reports.top_volatile_history(_chosen(spark, root, "gold_daily", **choice), None, None, 30, 5)


def stale_tickers(spark: SparkSession, root: str, as_of=None, **choice: Unpack[Choice]) -> DataFrame:
    """Tickers without a bar in the 10 days before the latest bar date."""
    return reports.stale_tickers(_chosen(spark, root, "silver", **choice), as_of, 10)


# --- dashboard datasets -----------------------------------------------------
# Every ticker over the whole date range.

TICKER_UNIVERSE_SQL = f"SELECT DISTINCT ticker FROM {GOLD_REL} g ORDER BY ticker"
DATE_BOUNDS_SQL = f"SELECT min(date) AS min_date, max(date) AS max_date FROM {GOLD_REL} g"
LATEST_SIGNALS_SQL = f"""
SELECT ticker, max(date) AS date,
       round_even(arg_max(close, date) FILTER (WHERE close IS NOT NULL), 2) AS close,
       round_even(arg_max(ma_7, date) FILTER (WHERE ma_7 IS NOT NULL), 2) AS ma_7,
       round_even(arg_max(ma_30, date) FILTER (WHERE ma_30 IS NOT NULL), 2) AS ma_30,
       arg_max({_sql_signal()}, date) AS signal
FROM {GOLD_REL} g
GROUP BY ticker ORDER BY ticker
"""
KPI_SNAPSHOT_SQL = f"""
WITH stepped AS (
  SELECT *, close - coalesce(lag(close) OVER (PARTITION BY ticker ORDER BY date), close) AS delta,
         row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn
  FROM {GOLD_REL} g
)
SELECT ticker, date, close, delta, daily_return * 100 AS daily_return_pct,
       printf('$%.2f', close) AS value_label,
       CASE WHEN daily_return IS NULL THEN 'N/A'
            ELSE printf('%.2f (%.2f%%)', delta, daily_return * 100) END AS delta_label
FROM stepped WHERE rn = 1
"""
CANDLESTICK_SERIES_SQL = f"""
SELECT date, open, high, low, close, ma_7, ma_30 FROM {GOLD_REL} g
WHERE ticker = (SELECT min(ticker) FROM {GOLD_REL} x) ORDER BY date
"""
RETURNS_SERIES_SQL = f"""
SELECT date, ticker, daily_return FROM {GOLD_REL} g ORDER BY date, ticker
"""
VOLATILITY_SERIES_SQL = f"""
SELECT date, ticker, volatility_30 FROM {GOLD_REL} g ORDER BY date, ticker
"""
MONTHLY_RETURN_MATRIX_SQL = f"""
SELECT ticker, printf('%d-%02d', year, month) AS period, avg(monthly_return) AS avg_monthly_return
FROM {MONTHLY_REL} m WHERE monthly_return IS NOT NULL
GROUP BY ticker, period ORDER BY ticker, period
"""
MONTHLY_HEATMAP_SQL = f"""
PIVOT ({MONTHLY_RETURN_MATRIX_SQL}) ON period USING max(avg_monthly_return)
GROUP BY ticker ORDER BY ticker
"""
CUMULATIVE_RETURNS_SQL = f"""
SELECT date, ticker, close,
       close / nullif(first_value(close) OVER (PARTITION BY ticker ORDER BY date
              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) - 1 AS cumulative_return
FROM {SILVER_REL} s ORDER BY ticker, date
"""


def ticker_universe(spark: SparkSession, root: str, **choice: Unpack[Choice]) -> DataFrame:
    """All tickers available for selection, in text order."""
    return dashboard.ticker_universe(_chosen(spark, root, "gold_daily", **choice))


def date_bounds(spark: SparkSession, root: str, **choice: Unpack[Choice]) -> DataFrame:
    """First and last bar date: the dashboard's default date filter."""
    return dashboard.date_bounds(_chosen(spark, root, "gold_daily", **choice))


def latest_signals(spark: SparkSession, root: str, **choice: Unpack[Choice]) -> DataFrame:
    """Latest close, averages and trend state of every ticker."""
    return dashboard.latest_signals(_chosen(spark, root, "gold_daily", **choice))


def kpi_snapshot(spark: SparkSession, root: str, **choice: Unpack[Choice]) -> DataFrame:
    """Headline figures of every ticker."""
    return dashboard.kpi_snapshot(_chosen(spark, root, "gold_daily", **choice))


def candlestick_series(spark: SparkSession, root: str, **choice: Unpack[Choice]) -> DataFrame:
    """Candlestick data of the first ticker over the whole history."""
    return dashboard.candlestick_series(_chosen(spark, root, "gold_daily", **choice))


def returns_series(spark: SparkSession, root: str, **choice: Unpack[Choice]) -> DataFrame:
    """Daily returns of every ticker."""
    return dashboard.returns_series(_chosen(spark, root, "gold_daily", **choice))


def volatility_series(spark: SparkSession, root: str, **choice: Unpack[Choice]) -> DataFrame:
    """30-bar volatility of every ticker."""
    return dashboard.volatility_series(_chosen(spark, root, "gold_daily", **choice))


def monthly_return_matrix(spark: SparkSession, root: str, **choice: Unpack[Choice]) -> DataFrame:
    """Heatmap data (long form) of every ticker."""
    return dashboard.monthly_return_matrix(_chosen(spark, root, "gold_monthly", **choice))


def monthly_heatmap(spark: SparkSession, root: str, **choice: Unpack[Choice]) -> DataFrame:
    """Heatmap of every ticker, one column per ``YYYY-MM`` period."""
    matrix = dashboard.monthly_return_matrix(_chosen(spark, root, "gold_monthly", **choice))
    return dashboard.heatmap_wide(matrix)


def cumulative_returns(spark: SparkSession, root: str, **choice: Unpack[Choice]) -> DataFrame:
    """Growth since the first bar for every ticker."""
    return dashboard.cumulative_returns(_chosen(spark, root, "silver", **choice))


# --- analytics ----------------------------------------------------------------

_BENCH_SERIES = f"(SELECT date, daily_return AS benchmark_return FROM {SILVER_REL} b WHERE ticker = '{BENCHMARK}')"
MARKET_BREADTH_SQL = f"""
SELECT date, count(*) AS n_tickers,
       count(*) FILTER (WHERE daily_return > 0) AS advancing,
       count(*) FILTER (WHERE daily_return < 0) AS declining,
       count(*) FILTER (WHERE daily_return = 0) AS unchanged,
       count(*) FILTER (WHERE daily_return IS NULL) AS no_return,
       count(*) FILTER (WHERE daily_return > 0) - count(*) FILTER (WHERE daily_return < 0)
           AS advance_decline
FROM {SILVER_REL} s GROUP BY date
"""
EQUAL_WEIGHT_INDEX_SQL = f"""
WITH d AS (SELECT date, count(*) AS n_tickers, avg(daily_return) AS mean_return
           FROM {SILVER_REL} s WHERE daily_return IS NOT NULL GROUP BY date)
SELECT date, n_tickers, mean_return,
       product(1 + mean_return) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           * 100 AS index_level
FROM d
"""
DAILY_TOP_MOVERS_SQL = f"""
WITH r AS (SELECT * FROM {SILVER_REL} s WHERE daily_return IS NOT NULL)
SELECT date, side, rank, ticker, daily_return, close FROM (
  SELECT date, 'gainer' AS side, CAST(row_number() OVER (PARTITION BY date
         ORDER BY daily_return DESC, ticker) AS INTEGER) AS rank, ticker, daily_return, close FROM r
  UNION ALL
  SELECT date, 'loser', CAST(row_number() OVER (PARTITION BY date
         ORDER BY daily_return ASC, ticker) AS INTEGER), ticker, daily_return, close FROM r
) x WHERE rank <= 5
"""
MAX_DRAWDOWN_SQL = f"""
WITH s AS (SELECT ticker, date, close,
                  max(close) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak
           FROM {SILVER_REL} x),
d AS (SELECT *, close / nullif(peak, 0) - 1 AS dd FROM s),
m AS (SELECT ticker, min(dd) AS max_drawdown FROM d GROUP BY ticker),
t AS (SELECT d.ticker, min(d.date) AS trough_date FROM d JOIN m
        ON d.ticker = m.ticker AND d.dd = m.max_drawdown GROUP BY d.ticker),
p AS (SELECT t.ticker, min(s.date) AS peak_date FROM t
        JOIN d tr ON tr.ticker = t.ticker AND tr.date = t.trough_date
        JOIN s ON s.ticker = t.ticker AND s.date <= t.trough_date AND s.close = tr.peak
      GROUP BY t.ticker)
SELECT m.ticker, m.max_drawdown, p.peak_date, t.trough_date
FROM m LEFT JOIN t ON t.ticker = m.ticker LEFT JOIN p ON p.ticker = m.ticker
"""
RETURN_CORRELATION_SQL = f"""
WITH r AS (SELECT ticker, date, daily_return FROM {SILVER_REL} s WHERE daily_return IS NOT NULL)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_days,
       CASE WHEN var_samp(a.daily_return) = 0 OR var_samp(b.daily_return) = 0 THEN NULL
            ELSE corr(a.daily_return, b.daily_return) END AS correlation
FROM r a JOIN r b ON a.date = b.date AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker HAVING count(*) >= 60
"""
BENCHMARK_RELATIVE_RETURNS_SQL = f"""
SELECT s.ticker, s.date, s.daily_return, b.benchmark_return,
       s.daily_return - b.benchmark_return AS excess_return
FROM {SILVER_REL} s JOIN {_BENCH_SERIES} b ON b.date = s.date
WHERE s.ticker <> '{BENCHMARK}'
"""
# Co-moments of (ticker return x, benchmark return y), updated one day at a time in date order.
_CO_MOMENTS = (
    "list_reduce(list({'x': daily_return, 'y': benchmark_return} ORDER BY date), "
    "lambda s, v: {'n': s.n + 1.0, "
    "'xm': s.xm + (v.x - s.xm) / (s.n + 1.0), "
    "'ym': s.ym + (v.y - s.ym) / (s.n + 1.0), "
    "'ck': s.ck + (v.x - s.xm) * (v.y - (s.ym + (v.y - s.ym) / (s.n + 1.0))), "
    "'m2': s.m2 + (v.y - s.ym) * ((v.y - s.ym) - (v.y - s.ym) / (s.n + 1.0))}, "
    "{'n': 0.0::DOUBLE, 'xm': 0.0::DOUBLE, 'ym': 0.0::DOUBLE, 'ck': 0.0::DOUBLE, 'm2': 0.0::DOUBLE})"
)
BETA_TO_BENCHMARK_SQL = f"""
SELECT ticker, n_days, (c.ck / (c.n - 1.0)) / nullif(c.m2 / (c.n - 1.0), 0) AS beta
FROM (
  SELECT ticker, count(*) AS n_days, {_CO_MOMENTS} AS c
  FROM ({BENCHMARK_RELATIVE_RETURNS_SQL}) p
  WHERE daily_return IS NOT NULL AND benchmark_return IS NOT NULL
  GROUP BY ticker HAVING count(*) >= 60
) m
"""
WEEKDAY_RETURN_PROFILE_SQL = f"""
SELECT ticker, day_of_week, count(*) AS n_bars,
       {layers.ordered_mean_sql('daily_return', 'date')} AS avg_daily_return,
       avg(volume) AS avg_volume
FROM {SILVER_REL} s GROUP BY ticker, day_of_week
"""
_SIGNALED = f"(SELECT *, {_sql_signal()} AS signal FROM {GOLD_REL} g)"
SIGNAL_TRANSITIONS_SQL = f"""
SELECT ticker, date, previous_signal, signal, close FROM (
  SELECT *, lag(signal) OVER (PARTITION BY ticker ORDER BY date) AS previous_signal FROM {_SIGNALED} s
) x WHERE previous_signal IS NOT NULL AND previous_signal <> signal
"""
TREND_STATE_SPELLS_SQL = f"""
WITH s AS (SELECT *, lag(signal) OVER w AS previous_signal, lag(close) OVER w AS previous_close
           FROM {_SIGNALED} g WINDOW w AS (PARTITION BY ticker ORDER BY date)),
n AS (SELECT *, sum(CASE WHEN previous_signal IS NULL OR previous_signal <> signal THEN 1 ELSE 0 END)
                OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS spell FROM s),
b AS (SELECT *, first_value(previous_close) OVER (PARTITION BY ticker, spell ORDER BY date)
                AS before_close FROM n)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, any_value(signal) AS signal,
       count(*) AS n_bars,
       arg_max(close, date) / nullif(min(before_close), 0) - 1 AS spell_return
FROM b GROUP BY ticker, spell
"""
SIGNAL_FORWARD_RETURNS_SQL = f"""
WITH s AS (SELECT *, lead(daily_return) OVER (PARTITION BY ticker ORDER BY date) AS next_return
           FROM {_SIGNALED} g)
SELECT ticker, signal, count(next_return) AS n_bars,
       {layers.ordered_mean_sql('next_return', 'date')} AS avg_next_return,
       avg(CASE WHEN next_return IS NULL THEN NULL WHEN next_return > 0 THEN 1.0 ELSE 0.0 END)
           AS hit_rate
FROM s GROUP BY ticker, signal
"""
MA_CROSSOVER_BACKTEST_SQL = f"""
WITH s AS (SELECT ticker, date, 1 + coalesce(daily_return, 0) AS growth,
                  coalesce(lag(ma_7 - ma_30 > 1e-12 * abs(ma_30)) OVER w, false) AS held
           FROM {GOLD_REL} g WINDOW w AS (PARTITION BY ticker ORDER BY date)),
t AS (SELECT *, held AND NOT coalesce(lag(held) OVER (PARTITION BY ticker ORDER BY date), false) AS entered FROM s)
SELECT ticker, count(*) AS n_bars, count(*) FILTER (WHERE held) AS held_bars,
       count(*) FILTER (WHERE entered) AS n_trades,
       product(CASE WHEN held THEN growth ELSE 1 END) - 1 AS strategy_return, product(growth) - 1 AS hold_return
FROM t GROUP BY ticker
"""
LONG_MOVING_AVERAGES_SQL = f"""
SELECT ticker, date, close,
       {layers.frame_mean_sql('close', 'w20')} AS ma_20,
       {layers.frame_mean_sql('close', 'w50')} AS ma_50,
       {layers.frame_mean_sql('close', 'w200')} AS ma_200
FROM {SILVER_REL} s
WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
       w200 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
"""


def _period_sql(unit: str, key_expr: str, key_name: str) -> str:
    return f"""
SELECT ticker, {key_expr} AS {key_name},
       arg_min(open, date) AS {unit}_open, max(high) AS {unit}_high, min(low) AS {unit}_low,
       arg_max(close, date) AS {unit}_close, CAST(sum(volume) AS BIGINT) AS {unit}_volume,
       count(*) AS trading_days,
       (arg_max(close, date) - arg_min(open, date)) / nullif(arg_min(open, date), 0) AS {unit}_return
FROM {SILVER_REL} s GROUP BY ticker, {key_name}
"""


WEEKLY_BARS_SQL = _period_sql("weekly", "CAST(date_trunc('week', date) AS DATE)", "week_start")
YEARLY_BARS_SQL = _period_sql("yearly", "year", "year")


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Advancing, declining and flat tickers per trading day."""
    return analytics.market_breadth(Warehouse(spark, root).silver())


def equal_weight_index(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weighted index level compounded from mean daily returns."""
    return analytics.equal_weight_index(Warehouse(spark, root).silver())


def daily_top_movers(spark: SparkSession, root: str) -> DataFrame:
    """Five largest gainers and losers per trading day."""
    return analytics.daily_top_movers(Warehouse(spark, root).silver(), 5)


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Largest peak-to-trough fall per ticker with its dates."""
    return analytics.max_drawdown(Warehouse(spark, root).silver())


def return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of daily returns for every ticker pair with 60+ shared days."""
    return analytics.return_correlation(Warehouse(spark, root).silver(), 60)


def benchmark_relative_returns(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker's daily return against the benchmark's."""
    return analytics.benchmark_relative_returns(Warehouse(spark, root).silver(), BENCHMARK)


def beta_to_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Beta of each ticker to the benchmark over 60+ shared days."""
    return analytics.beta_to_benchmark(Warehouse(spark, root).silver(), BENCHMARK, 60)


def weekday_return_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean return and volume per ticker and weekday."""
    return analytics.weekday_return_profile(Warehouse(spark, root).silver())


def signal_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a ticker's trend state changes."""
    return analytics.signal_transitions(Warehouse(spark, root).gold_daily())


def trend_state_spells(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken runs of one trend state per ticker."""
    return analytics.trend_state_spells(Warehouse(spark, root).gold_daily())


def signal_forward_returns(spark: SparkSession, root: str) -> DataFrame:
    """Next-day return statistics after each trend state, per ticker."""
    return analytics.signal_forward_returns(Warehouse(spark, root).gold_daily())


def ma_crossover_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Returns of holding each ticker only while its trend is bullish, and of holding it throughout."""
    return analytics.ma_crossover_backtest(Warehouse(spark, root).gold_daily())


def volatility_forecast(spark: SparkSession, root: str, out: str | None = None, split="2026-01-01") -> DataFrame:
    """Forecast volatility of each ticker's next 30 bars; its errors are kept as ``forecast_errors``."""
    paths = _paths(spark, "forecast", out)
    made = forecast.volatility_forecast(Warehouse(spark, root).gold_daily(), split)
    made.write.mode("overwrite").parquet(paths.report("volatility_forecast"))
    stored = spark.read.schema(made.schema).parquet(paths.report("volatility_forecast"))
    forecast.forecast_errors(stored).write.mode("overwrite").parquet(paths.report("forecast_errors"))
    return stored.drop("volatility_30")


def long_moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """20/50/200-bar moving averages of close on every clean bar."""
    return indicators.long_moving_averages(Warehouse(spark, root).silver())


def weekly_bars(spark: SparkSession, root: str) -> DataFrame:
    """ISO-week bars per ticker."""
    return resample.weekly_bars(Warehouse(spark, root).silver())


def yearly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-year bars per ticker."""
    return resample.yearly_bars(Warehouse(spark, root).silver())


# --- data quality ---------------------------------------------------------------

_CHECKED_REL = _rel(layers.CHECKED_SQL)
DUPLICATE_BAR_REPORT_SQL = f"""
SELECT ticker, bar_date AS date, count(*) AS n_rows, count(DISTINCT run_id) AS n_runs,
       count(DISTINCT (open, high, low, close, adj_close, volume)) AS n_versions
FROM {_CHECKED_REL} c WHERE bar_date IS NOT NULL
GROUP BY ticker, bar_date HAVING count(*) > 1
"""
REVISION_REPORT_SQL = f"""
WITH u AS ({layers.USABLE_SQL}),
k AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at ASC, volume DESC,
               close DESC, open DESC, high DESC, low DESC) AS first_rn,
            row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, volume DESC,
               close DESC, open DESC, high DESC, low DESC) AS last_rn,
            count(DISTINCT (raw_close, volume)) OVER (PARTITION BY ticker, date) AS n_versions
  FROM u)
SELECT f.ticker, f.date, f.n_versions, f.fetched_at AS first_fetched_at, f.raw_close AS first_close,
       f.volume AS first_volume, l.fetched_at AS last_fetched_at, l.raw_close AS last_close,
       l.volume AS last_volume
FROM k f JOIN k l ON f.ticker = l.ticker AND f.date = l.date AND l.last_rn = 1
WHERE f.first_rn = 1 AND f.n_versions > 1
"""
OHLC_CONSISTENCY_CHECK_SQL = f"""
SELECT ticker, date, issues FROM (
  SELECT ticker, date, list_filter([
      CASE WHEN high < low THEN 'high_below_low' END,
      CASE WHEN open < low OR open > high THEN 'open_outside_range' END,
      CASE WHEN close < low OR close > high THEN 'close_outside_range' END,
      CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price' END,
      CASE WHEN volume < 0 THEN 'negative_volume' END], lambda x: x IS NOT NULL) AS issues
  FROM {SILVER_REL} s
) x WHERE len(issues) > 0
"""
MISSING_TRADING_DAYS_SQL = f"""
WITH s AS {SILVER_REL},
days AS (SELECT DISTINCT date FROM s),
spans AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM s GROUP BY ticker)
SELECT t.ticker, d.date FROM spans t JOIN days d ON d.date > t.first_date AND d.date < t.last_date
WHERE NOT EXISTS (SELECT 1 FROM s x WHERE x.ticker = t.ticker AND x.date = d.date)
"""
DELIVERY_LAG_STATS_SQL = f"""
WITH l AS (SELECT ticker,
                  CAST(datediff('day', bar_date, CAST(timezone('UTC', fetched_at) AS DATE)) AS INTEGER)
                      AS lag_days
           FROM {_CHECKED_REL} c WHERE bar_date IS NOT NULL)
SELECT ticker, count(*) AS n_rows, min(lag_days) AS min_lag_days, max(lag_days) AS max_lag_days,
       avg(lag_days) AS avg_lag_days, count(*) FILTER (WHERE lag_days > 7) AS n_late
FROM l GROUP BY ticker
"""
MONTHLY_VOLUME_RECONCILIATION_SQL = f"""
WITH d AS (SELECT ticker, year, month, CAST(sum(volume) AS BIGINT) AS daily_volume
           FROM {SILVER_REL} s GROUP BY ticker, year, month)
SELECT coalesce(d.ticker, m.ticker) AS ticker, coalesce(d.year, m.year) AS year,
       coalesce(d.month, m.month) AS month, d.daily_volume, m.monthly_volume
FROM d FULL OUTER JOIN {MONTHLY_REL} m
  ON d.ticker = m.ticker AND d.year = m.year AND d.month = m.month
WHERE d.daily_volume IS DISTINCT FROM m.monthly_volume
"""
_SYMBOL = "upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g'))"
WATCHLIST_COVERAGE_SQL = f"""
WITH e AS (SELECT watchlist_id, {_SYMBOL} AS sym
           FROM (SELECT DISTINCT ON (watchlist_id, position) * FROM watch_symbols) w),
s AS (SELECT DISTINCT watchlist_id, sym FROM e WHERE sym <> ''),
k AS (SELECT DISTINCT ticker FROM vendor_bars)
SELECT c.watchlist_id, c.n_entries, c.n_blank, coalesce(p.n_symbols, 0) AS n_symbols,
       c.n_entries - c.n_blank - coalesce(p.n_symbols, 0) AS n_repeated,
       coalesce(p.n_unknown, 0) AS n_unknown
FROM (SELECT watchlist_id, count(*) AS n_entries, count(*) FILTER (WHERE sym = '') AS n_blank
      FROM e GROUP BY watchlist_id) c
LEFT JOIN (SELECT watchlist_id, count(*) AS n_symbols,
                  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.ticker = s.sym))
                      AS n_unknown
           FROM s GROUP BY watchlist_id) p ON p.watchlist_id = c.watchlist_id
"""


SPLIT_EVENTS_SQL = f"""
WITH b AS (
  SELECT ticker, date, raw_close, close AS adj_close FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date
              ORDER BY volume DESC, close DESC, open DESC, high DESC, low DESC, raw_close DESC) AS rn
    FROM ({layers.USABLE_SQL}) u) x WHERE rn = 1),
s AS (
  SELECT *, lag(raw_close) OVER w AS previous_close,
         (adj_close / nullif(lag(adj_close) OVER w, 0))
           / nullif(raw_close / nullif(lag(raw_close) OVER w, 0), 0) AS ratio
  FROM b WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT ticker, date, previous_close, raw_close AS close, {reports.R('ratio', 4)} AS ratio,
       CASE WHEN ratio >= 1 THEN 'split' ELSE 'consolidation' END AS kind
FROM s WHERE ratio >= 1.5 OR ratio <= 1.0 / 1.5
"""


def split_events(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a symbol split or consolidated, from raw versus adjusted closes."""
    return quality.split_events(Warehouse(spark, root).bars)


RUN_DIFF_SQL = f"""
WITH b AS (
  SELECT run_id, ticker, date, raw_close AS close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, ticker, date
              ORDER BY volume DESC, close DESC, open DESC, high DESC, low DESC, raw_close DESC) AS rn
    FROM ({layers.USABLE_SQL}) u) x WHERE rn = 1),
p AS (
  SELECT * FROM (
    SELECT watchlist_id, run_id,
           lag(run_id) OVER (PARTITION BY watchlist_id ORDER BY started_at, run_id) AS previous_run_id
    FROM fetch_runs WHERE finished_at IS NOT NULL) r
  WHERE previous_run_id IS NOT NULL),
l AS (SELECT p.watchlist_id, p.run_id, p.previous_run_id, b.ticker, b.date, b.close, b.volume
      FROM b JOIN p ON p.run_id = b.run_id),
e AS (SELECT p.watchlist_id, p.run_id, p.previous_run_id, b.ticker, b.date,
             b.close AS previous_close, b.volume AS previous_volume
      FROM b JOIN p ON p.previous_run_id = b.run_id),
j AS (
  SELECT coalesce(l.watchlist_id, e.watchlist_id) AS watchlist_id, coalesce(l.run_id, e.run_id) AS run_id,
         coalesce(l.previous_run_id, e.previous_run_id) AS previous_run_id,
         coalesce(l.ticker, e.ticker) AS ticker, coalesce(l.date, e.date) AS date,
         CASE WHEN e.ticker IS NULL THEN 'added' WHEN l.ticker IS NULL THEN 'withdrawn'
              WHEN l.close IS DISTINCT FROM e.previous_close
                   OR l.volume IS DISTINCT FROM e.previous_volume THEN 'revised' END AS change,
         e.previous_close, l.close, e.previous_volume, l.volume
  FROM l FULL OUTER JOIN e ON l.run_id = e.run_id AND l.ticker = e.ticker AND l.date = e.date)
SELECT * FROM j WHERE change IS NOT NULL
"""


def run_diff(spark: SparkSession, root: str) -> DataFrame:
    """Bars added, withdrawn or revised between consecutive runs of each watch-list."""
    land = Warehouse(spark, root).landing
    return quality.run_diff(land.bars, land.runs)


def duplicate_bar_report(spark: SparkSession, root: str) -> DataFrame:
    """Symbol-days landed more than once, with runs and versions."""
    return quality.duplicate_bar_report(Warehouse(spark, root).bars)


def revision_report(spark: SparkSession, root: str) -> DataFrame:
    """Bars revised between deliveries, first and last delivered values."""
    return quality.revision_report(Warehouse(spark, root).bars)


def ohlc_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars with inconsistent prices or volume."""
    return quality.ohlc_consistency_check(Warehouse(spark, root).silver())


def missing_trading_days(spark: SparkSession, root: str) -> DataFrame:
    """Market days missing inside each ticker's history."""
    return quality.missing_trading_days(Warehouse(spark, root).silver())


def delivery_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Landing delay per ticker and rows later than seven days."""
    return quality.delivery_lag_stats(Warehouse(spark, root).bars, 7)


def monthly_volume_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Months where monthly gold volume and summed silver volume disagree."""
    house = Warehouse(spark, root)
    return quality.monthly_volume_reconciliation(house.silver(), house.gold_monthly())


def watchlist_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Hygiene summary of every watch-list."""
    house = Warehouse(spark, root)
    return quality.watchlist_coverage(house.landing.watch, house.bars)


# --- sketches -------------------------------------------------------------------

APPROX_VOLUME_HEAVY_HITTERS_SQL = f"""
SELECT ticker, share AS volume_share_pct FROM (
  SELECT ticker, CAST(sum(volume) AS DOUBLE) * 100
         / CAST((SELECT sum(volume) FROM {SILVER_REL} t) AS DOUBLE) AS share
  FROM {SILVER_REL} s GROUP BY ticker) x
WHERE share >= 1.0
"""


def approx_active_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct tickers landed per bar month."""
    return sketches.approx_active_tickers(Warehouse(spark, root).bars)


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated tail and median quantiles of daily returns per ticker."""
    return sketches.approx_return_quantiles(Warehouse(spark, root).silver())


def approx_volume_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Tickers holding at least 1% of all clean volume."""
    return sketches.approx_volume_heavy_hitters(Warehouse(spark, root).silver(), 1.0)


# --- ingestion ------------------------------------------------------------------

_LAST_RUN = "(SELECT run_id FROM fetch_runs ORDER BY started_at DESC, run_id DESC LIMIT 1)"
_FIRST_LIST = "(SELECT min(watchlist_id) FROM watch_symbols)"
_RUN_SYMBOLS = f"""
SELECT DISTINCT r.run_id, r.run_date, r.finished_at IS NOT NULL AS finished, {_SYMBOL} AS ticker
FROM fetch_runs r JOIN watch_symbols w ON w.watchlist_id = r.watchlist_id
WHERE {_SYMBOL} <> ''
"""
_RUN_DELIVERY = f"""
SELECT c.run_id, c.ticker,
       count(*) FILTER (WHERE c.bar_date IS NULL) AS n_bad,
       count(*) FILTER (WHERE c.bar_date >= DATE '2019-01-01' AND c.bar_date < r.run_date) AS n_rows
FROM {_CHECKED_REL} c JOIN fetch_runs r ON r.run_id = c.run_id
GROUP BY c.run_id, c.ticker
"""
RUN_STATUS_HISTORY_SQL = f"""
SELECT s.run_id, s.run_date, s.finished, s.ticker, coalesce(d.n_rows, 0) AS n_rows,
       CASE WHEN coalesce(d.n_bad, 0) > 0 THEN 'error'
            WHEN coalesce(d.n_rows, 0) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM ({_RUN_SYMBOLS}) s LEFT JOIN ({_RUN_DELIVERY}) d ON d.run_id = s.run_id AND d.ticker = s.ticker
"""
INGEST_STATUS_SQL = f"""
SELECT ticker, n_rows, status FROM ({RUN_STATUS_HISTORY_SQL}) h WHERE run_id = {_LAST_RUN}
"""
WATCHLIST_BARS_SQL = f"""
SELECT ticker, date, open, high, low, close, volume FROM {SILVER_REL} s
WHERE date >= DATE '2019-01-01' AND ticker IN (
  SELECT {_SYMBOL} FROM watch_symbols WHERE watchlist_id = {_FIRST_LIST})
"""


def _latest_run_id(runs: DataFrame) -> int:
    row = runs.orderBy(F.desc("started_at"), F.desc("run_id")).select("run_id").first()
    if row is None:
        raise ValueError("no fetch runs")
    return int(row[0])


def run_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Status of every watch-list symbol in every fetch run."""
    house = Warehouse(spark, root)
    land = house.landing
    return ingest.run_symbol_status(land.bars, land.runs, land.watch)


def ingest_status(spark: SparkSession, root: str, run: int | None = None) -> DataFrame:
    """Delivery status per symbol of a fetch run, by default the latest."""
    land = Warehouse(spark, root).landing
    return ingest.ingest_status(land.bars, land.runs, land.watch, _latest_run_id(land.runs) if run is None else run)


def watchlist_bars(
    spark: SparkSession, root: str, watchlist: int | None = None, start=ingest.DEFAULT_START, end=None
) -> DataFrame:
    """Clean bars of a watch-list's symbols from ``start`` to before ``end``; by default the first list's since 2019."""
    house = Warehouse(spark, root)
    watch = house.landing.watch
    if watchlist is None:
        watchlist = watch.agg(F.min("watchlist_id")).first()[0]
    return ingest.watchlist_bars(house.silver(), watch, watchlist, start, end)



def adjustment_drift(spark: SparkSession, root: str) -> DataFrame:
    """Raw and adjusted returns of every bar, with the days the vendor adjusted for flagged."""
    return versions.adjustment_drift(Warehouse(spark, root).bars)


# --- jobs that write ------------------------------------------------------------


# ``out`` names the warehouse folder a job writes into; run again, the job replaces or carries
# on with what it finds there.  Without it the job starts in a fresh folder of the work area.


def _paths(spark: SparkSession, label: str, out: str | None) -> LayerPaths:
    return LayerPaths(out.rstrip("/") if out else workspace.fresh_folder(spark, label))


def bar_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every delivered version of each bar with its time span and return the stored table."""
    history = versions.bar_version_history(Warehouse(spark, root).bars)
    path = f"{workspace.fresh_folder(spark, 'versions')}/bar_versions"
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def build_silver(spark: SparkSession, root: str, out: str | None = None, at=REFRESH_AT) -> DataFrame:
    """Write silver (partitioned by ticker and year) and return the stored table.

    Rows read and written are kept as the report ``silver_rows``.
    """
    house = Warehouse(spark, root, at)
    paths = _paths(spark, "silver", out)
    refresh_plan.build_silver_table(house.bars, paths.silver, house.at, paths.report("silver_rows"))
    return read_layer(spark, paths.silver, schemas.SILVER)


def build_gold_daily(spark: SparkSession, root: str, out: str | None = None, at=REFRESH_AT) -> DataFrame:
    """Write the enriched daily table (partitioned by ticker) and return it."""
    house = Warehouse(spark, root, at)
    paths = _paths(spark, "gold-daily", out)
    write_gold_daily(layers.gold_daily(house.bars, house.at), paths.gold_daily)
    return read_layer(spark, paths.gold_daily, schemas.GOLD_DAILY)


def build_gold_monthly(spark: SparkSession, root: str, out: str | None = None, at=REFRESH_AT) -> DataFrame:
    """Write the monthly table (partitioned by ticker) and return it."""
    house = Warehouse(spark, root, at)
    paths = _paths(spark, "gold-monthly", out)
    write_gold_monthly(layers.gold_monthly(house.bars, house.at), paths.gold_monthly)
    return read_layer(spark, paths.gold_monthly, schemas.GOLD_MONTHLY)


def quarantine_bad_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the quarantine table of rejected landed rows and return it.

    Rows read, passed on and quarantined are kept as the report ``quarantine_rows``.
    """
    house = Warehouse(spark, root)
    paths = _paths(spark, "quarantine", out)
    refresh_plan.build_quarantine_table(house.bars, paths.quarantine, paths.report("quarantine_rows"))
    return read_layer(spark, paths.quarantine, schemas.QUARANTINE)


_LAYER_COUNTS = [
    ("landed", "SELECT * FROM vendor_bars"),
    ("quarantined", layers.QUARANTINE_SQL),
    ("silver", BUILD_SILVER_SQL),
    ("gold_daily", BUILD_GOLD_DAILY_SQL),
    ("gold_monthly", BUILD_GOLD_MONTHLY_SQL),
]
DAILY_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS layer, count(*) AS n_rows FROM ({sql}) t" for name, sql in _LAYER_COUNTS
)


def _columns_sql(schema) -> str:
    return "[" + ", ".join(f"'{c}'" for c in schema.fieldNames()) + "]"


LAYER_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS layer, count(*) AS n_rows, {_columns_sql(schema)} AS columns FROM ({sql}) t"
    for name, sql, schema in [
        ("landed", "SELECT * FROM vendor_bars", schemas.LANDED),
        ("silver", BUILD_SILVER_SQL, schemas.SILVER),
        ("gold_daily", BUILD_GOLD_DAILY_SQL, schemas.GOLD_DAILY),
        ("gold_monthly", BUILD_GOLD_MONTHLY_SQL, schemas.GOLD_MONTHLY),
    ]
)
REGISTER_GOLD_SQL = f"""
SELECT 'gold_daily_enriched' AS table_name, count(*) AS n_rows FROM {GOLD_REL} g
UNION ALL
SELECT 'gold_monthly_aggregates', count(*) FROM {MONTHLY_REL} m
"""


def daily_refresh(spark: SparkSession, root: str, out: str | None = None, at=REFRESH_AT) -> DataFrame:
    """Rebuild every layer, register gold, and report rows per layer."""
    house = Warehouse(spark, root, at)
    return refresh_plan.daily_refresh(spark, house.bars, _paths(spark, "refresh", out), house.at)


def publish_reports(
    spark: SparkSession, root: str, out: str | None = None, at=None, year: int = REPORT_YEAR, as_of=None,
    tickers: Sequence[str] | None = None, start=None, end=None,
) -> DataFrame:
    """Refresh the warehouse, write every report and dashboard dataset from it, and count their rows."""
    at = at or datetime.now(timezone.utc)
    paths = _paths(spark, "reports", out)
    bars = Warehouse(spark, root).bars
    return publish.publish_reports(spark, bars, paths, at, year, as_of, tickers, start, end)


def layer_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of every layer from landing to gold (layers from the snapshot)."""
    house = Warehouse(spark, root)
    return refresh_plan.layer_audit(
        house.bars, house.at, house.silver(), house.gold_daily(), house.gold_monthly()
    )


def build_gold_tables_from(spark: SparkSession, house: Warehouse, paths: LayerPaths) -> None:
    """Write both gold tables under ``paths``, from clean bars that are stored beside them in a few files."""
    layers.silver(house.bars, house.at).write.mode("overwrite").parquet(paths.staged)
    refresh_plan.build_gold_tables(spark, paths.staged, paths.gold_daily, paths.gold_monthly)


def register_gold(spark: SparkSession, root: str, out: str | None = None, at=REFRESH_AT) -> DataFrame:
    """Write both gold tables, register them by name and count them through SQL."""
    house = Warehouse(spark, root, at)
    paths = _paths(spark, "gold", out)
    build_gold_tables_from(spark, house, paths)
    names = register_gold_tables(spark, paths.gold_daily, paths.gold_monthly)
    return refresh_plan.registered_counts(spark, names)


def recover_partition_column(spark: SparkSession, root: str) -> DataFrame:
    """Write silver by ticker and year, then read it back from the folder names."""
    house = Warehouse(spark, root)
    paths = _paths(spark, "recover", None)
    write_silver(layers.silver(house.bars, house.at), paths.silver)
    return recover_partitions(spark, paths.silver, schemas.SILVER)


RECOVER_PARTITION_COLUMN_SQL = BUILD_SILVER_SQL


# Bronze rows of the given (run, ticker) pairs, as landed.
def _bronze_sql(chosen: str) -> str:
    return f"""
SELECT c.ticker, strftime(c.bar_date, '%Y-%m-%d') AS date,
       c.open * c.factor AS open, c.high * c.factor AS high, c.low * c.factor AS low,
       c.close * c.factor AS close, c.volume,
       CAST(year(c.bar_date) AS INTEGER) AS year, CAST(month(c.bar_date) AS INTEGER) AS month
FROM {_CHECKED_REL} c
JOIN ({chosen}) k ON k.run_id = c.run_id AND k.ticker = c.ticker
JOIN fetch_runs r ON r.run_id = c.run_id
WHERE c.bar_date >= DATE '2019-01-01' AND c.bar_date < r.run_date
"""


BUILD_BRONZE_SQL = _bronze_sql(
    f"SELECT run_id, ticker FROM ({RUN_STATUS_HISTORY_SQL}) h WHERE status = 'ok' AND run_id = {_LAST_RUN}"
)
REPLAY_RUNS_BRONZE_SQL = _bronze_sql(
    f"""SELECT run_id, ticker FROM (
          SELECT h.run_id, h.ticker, row_number() OVER (PARTITION BY h.ticker
                 ORDER BY r.started_at DESC, r.run_id DESC) AS rn
          FROM ({RUN_STATUS_HISTORY_SQL}) h JOIN fetch_runs r ON r.run_id = h.run_id
          WHERE h.status = 'ok') x WHERE rn = 1"""
)
BAR_UPSERT_SQL = f"""
SELECT ticker, date, open, high, low, close, volume, run_id, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, volume DESC,
            close DESC, open DESC, high DESC, low DESC, run_id DESC) AS rn
  FROM ({layers.USABLE_SQL}) u) x
WHERE rn = 1
"""
_LANDED_BEFORE = (
    "(SELECT min(fetched_at) FROM vendor_bars WHERE run_id = "
    "(SELECT run_id FROM vendor_bars ORDER BY fetched_at DESC, run_id DESC LIMIT 1))"
)
GOLD_AS_OF_LANDING_SQL = layers.sql_over(
    BUILD_GOLD_DAILY_SQL, f"SELECT * FROM vendor_bars WHERE fetched_at < {_LANDED_BEFORE}"
)
INCREMENTAL_GOLD_REFRESH_SQL = layers.sql_over(
    BUILD_GOLD_DAILY_SQL,
    f"""SELECT * FROM vendor_bars WHERE run_id IN (
          SELECT run_id FROM fetch_runs r WHERE (r.started_at, r.run_id) <=
            (SELECT (started_at, run_id) FROM fetch_runs WHERE run_id = {_LAST_RUN}))""",
)


def build_bronze(
    spark: SparkSession, root: str, out: str | None = None, run: int | None = None, start=ingest.DEFAULT_START, end=None
) -> DataFrame:
    """Land a fetch run's ok symbols as bronze and return the landed rows; by default the latest run's.

    Broken or empty symbols are skipped without stopping the others.  The
    run's delivery status per symbol is kept as the report ``ingest_status``.
    """
    land = Warehouse(spark, root).landing
    paths = _paths(spark, "bronze", out)
    status = bronze_plan.land_run(
        spark, land, _latest_run_id(land.runs) if run is None else run, paths.bronze, start, end
    )
    status.write.mode("overwrite").parquet(paths.report("ingest_status"))
    return bronze_plan.read_bronze(spark, paths.bronze)


def replay_runs_bronze(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land every fetch run in order and return the resulting bronze."""
    land = Warehouse(spark, root).landing
    paths = _paths(spark, "replay", out)
    bronze_plan.replay_runs(spark, land, paths.bronze, f"{paths.progress}/bronze")
    return bronze_plan.read_bronze(spark, paths.bronze)


def bar_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge every fetch run into a bar store in order and return the store."""
    land = Warehouse(spark, root).landing
    paths = _paths(spark, "store", out)
    upsert.merge_runs(spark, land, paths.bar_store, f"{paths.progress}/store")
    return upsert.read_store(spark, paths.bar_store)


def gold_as_of_landing(spark: SparkSession, root: str) -> DataFrame:
    """Gold daily as it stood before the most recently landed run began landing."""
    bars = Warehouse(spark, root).bars
    last_run = bars.select(F.max_by("run_id", F.struct("fetched_at", "run_id"))).scalar()
    cutoff = bars.where(F.col("run_id") == last_run).select(F.min("fetched_at")).scalar()
    return layers.gold_daily(bars.where(F.col("fetched_at") < cutoff), REFRESH_AT)


def incremental_gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store layers as of the runs before the latest, then merge the latest into them.

    A refresh replaces whole symbols, so silver too has one folder per symbol.
    """
    house = Warehouse(spark, root)
    land = house.landing
    run_id = _latest_run_id(land.runs)
    paths = _paths(spark, "incremental", None)
    before = land.bars.join(progress.runs_before(land.runs, run_id).select("run_id"), "run_id", "left_semi")
    refresh_plan.build_silver_table(before, paths.silver, house.at, partition_by=("ticker",))
    refresh_plan.build_gold_tables(spark, paths.silver, paths.gold_daily, paths.gold_monthly)
    incremental.refresh_after_run(spark, land.bars, run_id, paths, house.at, silver_by=("ticker",))
    return read_layer(spark, paths.gold_daily, schemas.GOLD_DAILY)


_RUN_ORDER = "run_id IN (SELECT run_id FROM fetch_runs r WHERE (r.started_at, r.run_id) {sign} (SELECT (started_at, run_id) FROM fetch_runs WHERE run_id = {last}))"


def _landed_sql(sign: str) -> str:
    """Landed rows of the runs before the latest one (``<``), or of those and the latest (``<=``)."""
    return f"SELECT * FROM vendor_bars WHERE {_RUN_ORDER.format(sign=sign, last=_LAST_RUN)}"


def _differs_sql(name: str) -> str:
    return (
        f"(a.{name} IS NULL) <> (b.{name} IS NULL) OR "
        f"coalesce(abs(a.{name} - b.{name}) > 1e-9 * greatest(1, abs(a.{name}), abs(b.{name})), false)"
    )


GOLD_CHANGE_FEED_SQL = f"""
SELECT a.ticker, a.date, CASE WHEN b.ticker IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       {", ".join(f"a.{name}" for name in change_feed.VALUES)}
FROM ({layers.sql_over(BUILD_GOLD_DAILY_SQL, _landed_sql("<="))}) a
LEFT JOIN ({layers.sql_over(BUILD_GOLD_DAILY_SQL, _landed_sql("<"))}) b ON b.ticker = a.ticker AND b.date = a.date
WHERE b.ticker IS NULL OR {" OR ".join(map(_differs_sql, change_feed.VALUES))}
"""


def gold_change_feed(spark: SparkSession, root: str, out: str | None = None, at=REFRESH_AT) -> DataFrame:
    """The enriched daily rows that the latest fetch run adds or changes.

    Without a warehouse in ``out``, the layers are first built from the runs before it.
    """
    land = open_landing(spark, root)
    run_id, paths = _latest_run_id(land.runs), _paths(spark, "changes", out)
    workspace.ensure_checkpointing(spark)
    if not progress.applied_runs(spark, f"{paths.progress}/built"):
        before = land.bars.join(progress.runs_before(land.runs, run_id).select("run_id"), "run_id", "left_semi")
        change_feed.build_layers(spark, before, paths, at, change_feed.GROUPS)
        progress.mark_applied(spark, f"{paths.progress}/built", run_id)
    return change_feed.deliver_changes(spark, land.bars, run_id, paths, at, change_feed.GROUPS)


def refresh_version(spark: SparkSession, root: str, out: str | None = None, at=REFRESH_AT, database: str = "bars") -> DataFrame:
    """Refresh a warehouse whose tables change together; count the rows of its published tables."""
    house = VersionedWarehouse(spark, _paths(spark, "versions", out).root, database)
    house.create()
    house.refresh(open_landing(spark, root).bars, max(house.versions(), default=0) + 1, at)
    return refresh_plan.registered_counts(spark, [f"{database}.{table}" for table in TABLES])


HOLDING_PERIOD_RETURNS_SQL = f"""
WITH g AS (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS close_before FROM {GOLD_REL} b),
     y AS (SELECT DISTINCT ticker, year FROM g)
SELECT s.ticker, s.year AS start_year, e.year AS end_year, count(*) AS n_bars,
       arg_max(g.close, g.date) / nullif(coalesce(arg_min_null(g.close_before, g.date), arg_min(g.close, g.date)), 0) - 1 AS total_return,
       avg(g.daily_return) AS avg_daily_return, avg(g.volatility_30) AS avg_volatility_30
FROM y s JOIN y e ON e.ticker = s.ticker AND e.year >= s.year
JOIN g ON g.ticker = s.ticker AND g.year BETWEEN s.year AND e.year
GROUP BY s.ticker, s.year, e.year
"""
BARS_KNOWN_AT_RUN_SQL = f"""
SELECT run_id, ticker, known_date, known_close, CAST(run_date - known_date AS INTEGER) AS days_old FROM (
  SELECT r.run_id, w.ticker, r.run_date, u.date AS known_date, u.close AS known_close,
         row_number() OVER (PARTITION BY r.run_id, w.ticker ORDER BY u.date DESC NULLS LAST, u.volume DESC,
                            u.close DESC, u.open DESC, u.high DESC, u.low DESC) AS place
  FROM fetch_runs r
  JOIN (SELECT DISTINCT watchlist_id, {_SYMBOL} AS ticker FROM watch_symbols) w ON w.watchlist_id = r.watchlist_id AND w.ticker <> ''
  LEFT JOIN ({layers.USABLE_SQL}) u ON u.ticker = w.ticker AND u.fetched_at < r.started_at) k
WHERE place = 1
"""


def holding_period_returns(spark: SparkSession, root: str) -> DataFrame:
    """Return and fluctuation of every symbol over every span of calendar years."""
    return holding.holding_period_returns(Warehouse(spark, root).gold_daily())


def bars_known_at_run(spark: SparkSession, root: str) -> DataFrame:
    """The latest bar of every watched symbol that each fetch run could know when it started."""
    land = open_landing(spark, root)
    return known.bars_known_at_run(land.bars, land.runs, land.watch)


def landing_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store a profile of every fetch run's delivery; return them with that of all runs together.

    With a warehouse in ``out``, runs that it has a profile of are not read again.
    """
    bars, paths = open_landing(spark, root).bars, _paths(spark, "profiles", out)
    done = progress.applied_runs(spark, f"{paths.progress}/profiled")
    new = {row["run_id"] for row in bars.select("run_id").distinct().collect()} - done
    if new:
        rows = profile.run_profiles(bars.where(F.col("run_id").isin(new)))
        placed = rows.repartition("run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        placed.partitionBy("run_id").parquet(paths.profiles)
        progress.mark_applied(spark, f"{paths.progress}/profiled", *new)
    stored = spark.read.schema(profile.PROFILES).parquet(paths.profiles)
    each = profile.combined_profile(stored, F.col("run_id").cast("string"))
    return each.unionByName(profile.combined_profile(stored, "all"))


def land_vendor_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the vendor's download files below ``root`` as one stored table and return it.

    The paths of files that could not be read are kept as the report ``unreadable_files``.
    """
    workspace.ensure_checkpointing(spark)
    paths, found = _paths(spark, "vendor-files", out), vendor_files.land_vendor_files(spark, root)
    found.bars.write.mode("overwrite").parquet(paths.downloads)
    found.unreadable.write.mode("overwrite").parquet(paths.report("unreadable_files"))
    return spark.read.schema(found.bars.schema).parquet(paths.downloads)


FETCH_PLAN_SQL = f"""
WITH s AS (SELECT ticker, date FROM {SILVER_REL} b),
     m AS (SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM s) d),
     w AS (SELECT DISTINCT {_SYMBOL} AS ticker FROM watch_symbols WHERE {_SYMBOL} <> ''),
     f AS (SELECT w.ticker, min(s.date) AS first_date FROM w LEFT JOIN s ON s.ticker = w.ticker GROUP BY w.ticker),
     lacking AS (
       SELECT f.ticker, f.first_date, m.date, m.day, m.day - row_number() OVER (PARTITION BY f.ticker ORDER BY m.day) AS stretch
       FROM f JOIN m ON f.first_date IS NULL OR m.date >= f.first_date
       WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.ticker = f.ticker AND s.date = m.date))
SELECT ticker, min(date) AS from_date, max(date) AS to_date, count(*) AS n_days,
       CASE WHEN any_value(first_date) IS NULL THEN 'new' WHEN max(date) = (SELECT max(date) FROM m) THEN 'behind' ELSE 'gap' END AS reason
FROM lacking GROUP BY ticker, stretch
"""
UNUSUAL_MOVES_SQL = f"""
SELECT * FROM (
  SELECT ticker, date, close, daily_return,
         abs(daily_return) / nullif(lag(volatility_30) OVER (PARTITION BY ticker ORDER BY date), 0) AS move_ratio, volume,
         volume / nullif(avg(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0) AS volume_ratio
  FROM {GOLD_REL} g) r
WHERE move_ratio >= 4 OR volume_ratio >= 5
"""


def fetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """The days that are still to be fetched for every watched symbol."""
    house = Warehouse(spark, root)
    return alerts.fetch_plan(house.silver(), house.landing.watch)


def unusual_moves(spark: SparkSession, root: str, **choice: Unpack[Choice]) -> DataFrame:
    """Days on which a symbol moved or traded far beyond what had been usual for it."""
    gold = _chosen(spark, root, "gold_daily", choice.pop("warehouse", None), watchlist=choice.pop("watchlist", None))
    return dashboard.select_bars(alerts.unusual_moves(gold), **choice)


_FAULTY = "SELECT run_id FROM fetch_runs WHERE finished_at IS NULL"
WITHDRAW_RUNS_SQL = f"""
SELECT a.ticker, a.date, CASE WHEN b.ticker IS NULL THEN 'removed' ELSE 'replaced' END AS effect,
       a.close AS old_close, b.close AS new_close, a.volume AS old_volume, b.volume AS new_volume
FROM {SILVER_REL} a
LEFT JOIN ({layers.sql_over(BUILD_SILVER_SQL, f"SELECT * FROM vendor_bars WHERE run_id NOT IN ({_FAULTY})")}) b
  ON b.ticker = a.ticker AND b.date = a.date
WHERE b.ticker IS NULL OR a.volume <> b.volume OR {" OR ".join(
    f"abs(a.{name} - b.{name}) > 1e-9 * greatest(abs(a.{name}), abs(b.{name}))" for name in withdraw.PRICES)}
"""


def withdraw_runs(
    spark: SparkSession, root: str, out: str | None = None, at=REFRESH_AT, database: str | None = None,
    runs: Sequence[int] | None = None,
) -> DataFrame:
    """Take back what fetch runs landed, by default all that stopped part-way; list the bars this changes."""
    land, folder = open_landing(spark, root), _paths(spark, "withdrawal", out).root
    house = VersionedWarehouse(spark, folder, database or folder.rsplit("/", 1)[1].replace("-", "_"), buckets_for(land.bars))
    house.create()
    if house.published_version() is None:
        house.refresh(land.bars, 1, at)
    if runs is None:
        runs = [row["run_id"] for row in land.runs.where("finished_at is null").select("run_id").collect()]
    return withdraw.withdraw_runs(house, land.bars, runs, at)


# --- watch-lists ----------------------------------------------------------------

_ADDED = f"""(SELECT watchlist_id, {_SYMBOL} AS ticker, min(added_at) AS added_at
FROM watch_symbols WHERE {_SYMBOL} <> '' GROUP BY ALL)"""
WATCHLIST_PORTFOLIOS_SQL = f"""
WITH p AS (SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month_start, arg_max(close, date) AS price FROM {SILVER_REL} s GROUP BY ALL),
     r AS (SELECT p.ticker, p.month_start, p.price / b.price - 1 AS price_return
           FROM p JOIN p b ON b.ticker = p.ticker AND b.month_start = p.month_start - INTERVAL 1 MONTH WHERE b.price <> 0),
     h AS (SELECT a.watchlist_id, r.month_start, count(*) AS n_held, avg(r.price_return) AS portfolio_return
           FROM {_ADDED} a JOIN r ON r.ticker = a.ticker AND a.added_at < CAST(r.month_start AS TIMESTAMPTZ) GROUP BY ALL)
SELECT h.*, q.price_return AS benchmark_return,
       100 * product(1 + h.portfolio_return) OVER (PARTITION BY h.watchlist_id ORDER BY h.month_start) AS value
FROM h LEFT JOIN r q ON q.ticker = '{BENCHMARK}' AND q.month_start = h.month_start
"""
_LIST_BRONZE = _bronze_sql(
    f"""SELECT run_id, ticker FROM (
          SELECT h.run_id, h.ticker, row_number() OVER (PARTITION BY r.watchlist_id, h.ticker
                 ORDER BY r.started_at DESC, r.run_id DESC) AS rn
          FROM ({RUN_STATUS_HISTORY_SQL}) h JOIN fetch_runs r ON r.run_id = h.run_id
          WHERE h.status = 'ok') x WHERE rn = 1"""
).replace("SELECT c.ticker,", "SELECT r.watchlist_id, c.run_id, c.ticker,", 1)
WATCHLIST_WAREHOUSES_SQL = f"""
WITH b AS ({_LIST_BRONZE}),
     l AS (SELECT watchlist_id, ticker, any_value(run_id) AS run_id, count(*) AS bronze_rows FROM b GROUP BY ALL),
     c AS (SELECT * FROM b WHERE volume IS NOT NULL AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
           QUALIFY row_number() OVER (PARTITION BY watchlist_id, ticker, date ORDER BY volume DESC, close DESC, open DESC, high DESC, low DESC) = 1),
     g AS (SELECT watchlist_id, ticker, count(*) OVER w AS clean_bars, CAST(date AS DATE) AS latest_date, close AS latest_close,
                  avg(close) OVER (w ROWS 6 PRECEDING) AS ma_7, avg(close) OVER (w ROWS 29 PRECEDING) AS ma_30
           FROM c WINDOW w AS (PARTITION BY watchlist_id, ticker ORDER BY date)
           QUALIFY row_number() OVER (PARTITION BY watchlist_id, ticker ORDER BY date DESC) = 1)
SELECT a.watchlist_id, a.ticker, l.run_id, coalesce(l.bronze_rows, 0) AS bronze_rows, coalesce(g.clean_bars, 0) AS clean_bars,
       g.latest_date, g.latest_close, g.ma_7, g.ma_30,
       CASE WHEN g.ticker IS NULL THEN NULL WHEN abs(g.ma_7 - g.ma_30) <= 1e-12 * abs(g.ma_30) THEN 'NEUTRAL'
            WHEN g.ma_7 > g.ma_30 THEN 'BULLISH' ELSE 'BEARISH' END AS signal
FROM {_ADDED} a LEFT JOIN l USING (watchlist_id, ticker) LEFT JOIN g USING (watchlist_id, ticker)
"""


def watchlist_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """How every watch-list would have done as a portfolio, divided equally each month."""
    house = Warehouse(spark, root)
    return portfolios.watchlist_portfolios(house.silver(), house.landing.watch, BENCHMARK)


def minimum_variance_weights(spark: SparkSession, root: str) -> DataFrame:
    """How to divide money among each watch-list's symbols so that the whole fluctuates least."""
    workspace.ensure_checkpointing(spark)
    house = Warehouse(spark, root)
    return portfolios.minimum_variance_weights(house.silver(), house.landing.watch)


def watchlist_warehouses(spark: SparkSession, root: str, out: str | None = None, at=REFRESH_AT) -> DataFrame:
    """Build every watch-list a warehouse from its own fetch runs; report the state of every symbol."""
    return watchlists.build_watchlist_warehouses(spark, open_landing(spark, root), _paths(spark, "watch-lists", out), at)
