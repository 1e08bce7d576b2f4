"""The silver and gold layers as pure transforms of the landed bars.

Writers live in :mod:`barlake.sources.layers` and whole jobs in
:mod:`barlake.plans`; these functions only declare the plans, so callers can
filter, join or write them as they like and Catalyst still sees one plan.

The ``*_SQL`` constants state the same tables in DuckDB SQL over the landing
tables (``vendor_bars``); the test-suite compares both.  ``{at}`` is filled
with a timestamp literal by :func:`sql_with_at`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlake.operators.clean import clean_bars
from barlake.operators.indicators import to_gold_daily, to_silver
from barlake.operators.resample import monthly_bars


def silver(landed: DataFrame, at) -> DataFrame:
    """Clean, adjusted, deduplicated bars with return, range, weekday and load stamp."""
    return to_silver(clean_bars(landed), at)


def gold_daily(landed: DataFrame, at) -> DataFrame:
    """Silver bars with 7/30-bar moving averages of close and rolling volatility."""
    return to_gold_daily(silver(landed, at))


def gold_monthly(landed: DataFrame, at) -> DataFrame:
    """Monthly bars per ticker resampled from silver."""
    return monthly_bars(silver(landed, at))


# Landed rows with their parsed date, adjustment factor and rejection reason.
CHECKED_SQL = """
SELECT v.*,
       CASE WHEN regexp_full_match(v.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(v.date AS DATE) END AS bar_date,
       v.adj_close / nullif(v.close, 0) AS factor
FROM vendor_bars v
"""

REASON_SQL = """
CASE WHEN bar_date IS NULL THEN 'bad_date'
     WHEN volume IS NULL OR open IS NULL OR isnan(open) OR high IS NULL OR isnan(high)
          OR low IS NULL OR isnan(low) OR close IS NULL OR isnan(close) THEN 'missing_value'
     WHEN factor IS NULL OR isnan(open * factor) OR isnan(high * factor)
          OR isnan(low * factor) OR isnan(close * factor) THEN 'no_adjustment'
END
"""

# Usable landed rows, prices adjusted, before deduplication.
USABLE_SQL = f"""
SELECT ticker, bar_date AS date, open * factor AS open, high * factor AS high,
       low * factor AS low, close * factor AS close, volume, run_id, fetched_at,
       close AS raw_close
FROM ({CHECKED_SQL}) c
WHERE ({REASON_SQL}) IS NULL
"""

CLEAN_SQL = f"""
SELECT ticker, date, open, high, low, close, volume
FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
            ORDER BY volume DESC, close DESC, open DESC, high DESC, low DESC) AS rn
  FROM ({USABLE_SQL}) u
) r
WHERE rn = 1
"""

SILVER_SQL = f"""
SELECT ticker, date, open, high, low, close, volume,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS daily_return,
       high - low AS price_range,
       CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
       {{at}} AS ingestion_timestamp
FROM ({CLEAN_SQL}) b
WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""



def frame_mean_sql(column: str, window: str) -> str:
    """Mean over a window frame, summed oldest value first."""
    return (
        f"list_reduce(list({column}) OVER {window}, lambda a, x: a + x, 0.0::DOUBLE)"
        f" / count({column}) OVER {window}"
    )


def frame_moments_sql(column: str, window: str) -> str:
    """Welford's running (n, mean, m2) over a window frame's non-NULL values, oldest first."""
    return (
        f"list_reduce(list_filter(list({column}) OVER {window}, lambda v: v IS NOT NULL), "
        "lambda s, x: {'n': s.n + 1.0, 'mean': s.mean + (x - s.mean) / (s.n + 1.0), "
        "'m2': s.m2 + (x - s.mean) * ((x - s.mean) - (x - s.mean) / (s.n + 1.0))}, "
        "{'n': 0.0::DOUBLE, 'mean': 0.0::DOUBLE, 'm2': 0.0::DOUBLE})"
    )


def ordered_mean_sql(column: str, order: str) -> str:
    """Mean of a group's non-NULL values, summed in ``order``."""
    values = f"list_filter(list({column} ORDER BY {order}), lambda v: v IS NOT NULL)"
    return f"list_reduce({values}, lambda a, x: a + x, 0.0::DOUBLE) / nullif(count({column}), 0)"


def ordered_moments_sql(column: str, order: str) -> str:
    """Welford's (n, mean, m2) over a group's non-NULL values, taken in ``order``."""
    return (
        f"list_reduce(list_filter(list({column} ORDER BY {order}), lambda v: v IS NOT NULL), "
        "lambda s, x: {'n': s.n + 1.0, 'mean': s.mean + (x - s.mean) / (s.n + 1.0), "
        "'m2': s.m2 + (x - s.mean) * ((x - s.mean) - (x - s.mean) / (s.n + 1.0))}, "
        "{'n': 0.0::DOUBLE, 'mean': 0.0::DOUBLE, 'm2': 0.0::DOUBLE})"
    )


def sample_stddev_sql(moments: str) -> str:
    """Sample standard deviation from a moments struct; NULL below two values."""
    return f"CASE WHEN {moments}.n < 2 THEN NULL ELSE sqrt({moments}.m2 / ({moments}.n - 1.0)) END"


GOLD_DAILY_SQL = f"""
SELECT * EXCLUDE (m7, m30),
       {sample_stddev_sql('m7')} AS volatility_7,
       {sample_stddev_sql('m30')} AS volatility_30
FROM (
  SELECT s.*,
         {frame_mean_sql('close', 'w7')} AS ma_7,
         {frame_mean_sql('close', 'w30')} AS ma_30,
         {frame_moments_sql('daily_return', 'w7')} AS m7,
         {frame_moments_sql('daily_return', 'w30')} AS m30
  FROM ({SILVER_SQL}) s
  WINDOW w7 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
) g
"""

GOLD_MONTHLY_SQL = f"""
SELECT ticker, year, month,
       arg_min(open, date) AS monthly_open,
       max(high) AS monthly_high,
       min(low) AS monthly_low,
       arg_max(close, date) AS monthly_close,
       CAST(sum(volume) AS BIGINT) AS monthly_volume,
       {ordered_mean_sql('daily_return', 'date')} AS avg_daily_return,
       {sample_stddev_sql('(' + ordered_moments_sql('daily_return', 'date') + ')')} AS monthly_volatility,
       count(date) AS trading_days,
       (arg_max(close, date) - arg_min(open, date)) / nullif(arg_min(open, date), 0)
           AS monthly_return
FROM ({SILVER_SQL}) s
GROUP BY ticker, year, month
"""

QUARANTINE_SQL = f"""
SELECT ticker, date, open, high, low, close, adj_close, volume, run_id, fetched_at, reason
FROM (SELECT *, {REASON_SQL} AS reason FROM ({CHECKED_SQL}) c) q
WHERE reason IS NOT NULL
"""


def sql_over(sql: str, landed_sql: str) -> str:
    """A reference SQL text reading ``landed_sql`` instead of all of ``vendor_bars``."""
    return sql.replace("FROM vendor_bars v", f"FROM ({landed_sql}) v")


def sql_with_at(sql: str, at: str) -> str:
    """Fill ``{at}`` in a reference SQL text with a UTC timestamp literal."""
    return sql.replace("{at}", f"TIMESTAMPTZ '{at}+00'")
