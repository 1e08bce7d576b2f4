"""Cleaning landed bars: validation, quarantine, adjustment and deduplication.

The vendor re-sends whole histories, so one ``(ticker, date)`` arrives many
times, sometimes revised.  Deduplication is an aggregation keyed by
``(ticker, date)``: Spark combines repeats map-side before the shuffle, so a
symbol that holds a large share of all landed rows (the benchmark is fetched
by every run) never lands in one task with all its copies.  After
deduplication a ticker holds at most one row per calendar day, which bounds
every per-ticker window downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions import adjusted_prices, adjustment_factor, is_missing, parse_iso_date
from barlake.functions.prices import PRICE_COLUMNS

# Quarantine reasons, in the order they are tested.
BAD_DATE = "bad_date"
MISSING_VALUE = "missing_value"
NO_ADJUSTMENT = "no_adjustment"

# Among deliveries of one (ticker, date) the kept bar is the greatest by
# this key, compared field by field: volume, then adjusted close, open, high, low.
PREFERENCE = ("volume", "close", "open", "high", "low")


def _checked(landed: DataFrame) -> DataFrame:
    """Landed rows plus ``bar_date``, ``factor`` and ``reason`` (NULL when kept).

    The factor is projected once, so every check reuses it.
    """
    staged = landed.withColumns({"bar_date": parse_iso_date("date"), "factor": adjustment_factor()})
    factor = F.col("factor")
    adjusted = adjusted_prices(factor)
    raw_missing = F.col("volume").isNull()
    for name in PRICE_COLUMNS:
        raw_missing = raw_missing | is_missing(F.col(name))
    adjusted_missing = is_missing(factor)
    for name in PRICE_COLUMNS:
        adjusted_missing = adjusted_missing | F.isnan(adjusted[name])
    reason = (
        F.when(F.col("bar_date").isNull(), F.lit(BAD_DATE))
        .when(raw_missing, F.lit(MISSING_VALUE))
        .when(adjusted_missing, F.lit(NO_ADJUSTMENT))
    )
    return staged.withColumn("reason", reason)


def rejection_reason(landed: DataFrame) -> DataFrame:
    """Landed rows with ``reason``: NULL when cleaning keeps the row.

    ``bad_date``: the date text is not exactly ``YYYY-MM-DD`` naming a real
    day.  ``missing_value``: volume NULL, or a price NULL or NaN.
    ``no_adjustment``: the adjustment factor ``adj_close / close`` cannot be
    applied (``adj_close`` NULL, ``close`` 0).
    """
    return _checked(landed).drop("bar_date", "factor")


def quarantine_bad_rows(landed: DataFrame) -> DataFrame:
    """Every landed row cleaning rejects, unchanged, with the first reason.

    Together with :func:`usable_bars` this partitions the landed rows:
    nothing disappears silently.
    """
    return (
        rejection_reason(landed)
        .where(F.col("reason").isNotNull())
        .select(*schemas.QUARANTINE.fieldNames())
    )


def usable_bars(landed: DataFrame) -> DataFrame:
    """Landed rows cleaning keeps, before deduplication.

    Columns: ticker, date (DATE), the adjusted open/high/low/close, volume,
    run_id, fetched_at, and the unadjusted close as ``raw_close`` for
    revision tracking (volume is never adjusted).
    """
    checked = _checked(landed).where(F.col("reason").isNull())
    adjusted = adjusted_prices(F.col("factor"))
    return checked.select(
        "ticker",
        F.col("bar_date").alias("date"),
        *[adjusted[name].alias(name) for name in PRICE_COLUMNS],
        "volume",
        "run_id",
        "fetched_at",
        F.col("close").alias("raw_close"),
    )


def preference_key() -> Column:
    """Struct that orders deliveries of one bar by the cleaning preference."""
    return F.struct(*[F.col(c) for c in PREFERENCE])


def best_bar_per_day(usable: DataFrame) -> DataFrame:
    """One bar per ``(ticker, date)``: the delivery greatest by :data:`PREFERENCE`.

    Exact ties are identical in every kept column, so the result does not
    depend on input order or partitioning.
    """
    best = usable.groupBy("ticker", "date").agg(F.max(preference_key()).alias("best"))
    return best.select(
        "ticker",
        "date",
        F.col("best.open").alias("open"),
        F.col("best.high").alias("high"),
        F.col("best.low").alias("low"),
        F.col("best.close").alias("close"),
        F.col("best.volume").alias("volume"),
    )


def clean_bars(landed: DataFrame) -> DataFrame:
    """Validated, adjusted, deduplicated bars (no derived columns yet)."""
    return best_bar_per_day(usable_bars(landed))
