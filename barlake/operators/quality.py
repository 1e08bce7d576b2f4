"""Data-quality reports over the landing zone and the clean layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import parse_iso_date, utc_date
from barlake.operators.clean import PREFERENCE, usable_bars
from barlake.operators.indicators import by_ticker
from barlake.operators.ingest import normalised_symbol


def _dated(landed: DataFrame) -> DataFrame:
    """Landed rows whose date text is valid, with the parsed ``bar_date``."""
    return landed.withColumn("bar_date", parse_iso_date("date")).where(F.col("bar_date").isNotNull())


def duplicate_bar_report(landed: DataFrame) -> DataFrame:
    """Symbol-days landed more than once: rows, runs and distinct versions.

    A version is the tuple (open, high, low, close, adj_close, volume) with
    NULL equal to NULL and NaN equal to NaN.
    """
    version = F.struct("open", "high", "low", "close", "adj_close", "volume").alias("version")
    # Exact copies collapse first in a plain hash aggregate, so the distinct
    # counts below only see one row per (run, version) of each bar.
    copies = _dated(landed).groupBy("ticker", F.col("bar_date").alias("date"), "run_id", version).agg(
        F.count(F.lit(1)).alias("copies")
    )
    out = copies.groupBy("ticker", "date").agg(
        F.sum("copies").alias("n_rows"),
        F.count_distinct("run_id").alias("n_runs"),
        F.count_distinct("version").alias("n_versions"),
    )
    return out.where(F.col("n_rows") > 1)


def revision_report(landed: DataFrame) -> DataFrame:
    """Bars whose delivered (close, volume) changed between deliveries.

    Only rows cleaning keeps count.  First and last are by ``fetched_at``;
    among equal ``fetched_at`` the delivery cleaning prefers wins.  Reported
    values are unadjusted.
    """
    usable = usable_bars(landed)
    shown = F.struct("fetched_at", F.col("raw_close").alias("close"), "volume")
    prefer_late = F.struct("fetched_at", "volume", "close", "open", "high", "low")
    prefer_early = F.struct(
        "fetched_at",
        (-F.col("volume")).alias("v"),
        (-F.col("close")).alias("c"),
        (-F.col("open")).alias("o"),
        (-F.col("high")).alias("h"),
        (-F.col("low")).alias("l"),
    )
    out = usable.groupBy("ticker", "date").agg(
        F.count_distinct(F.struct("raw_close", "volume")).alias("n_versions"),
        F.min_by(shown, prefer_early).alias("first"),
        F.max_by(shown, prefer_late).alias("last"),
    )
    return out.where(F.col("n_versions") > 1).select(
        "ticker",
        "date",
        "n_versions",
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("first.close").alias("first_close"),
        F.col("first.volume").alias("first_volume"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("last.close").alias("last_close"),
        F.col("last.volume").alias("last_volume"),
    )


# Consistency checks on a clean bar, in reporting order.
OHLC_CHECKS = (
    ("high_below_low", "high < low"),
    ("open_outside_range", "open < low OR open > high"),
    ("close_outside_range", "close < low OR close > high"),
    ("non_positive_price", "open <= 0 OR high <= 0 OR low <= 0 OR close <= 0"),
    ("negative_volume", "volume < 0"),
)


def ohlc_consistency_check(silver: DataFrame) -> DataFrame:
    """Clean bars failing any consistency check, with the failed codes in order."""
    issues = F.array_compact(
        F.array(*[F.when(F.expr(rule), F.lit(code)) for code, rule in OHLC_CHECKS])
    )
    flagged = silver.select("ticker", "date", issues.alias("issues"))
    return flagged.where(F.size("issues") > 0)


def market_days(silver: DataFrame) -> DataFrame:
    """Dates on which at least one ticker has a bar (one row per calendar day at most)."""
    return silver.select("date").distinct()


def missing_trading_days(silver: DataFrame) -> DataFrame:
    """Market days inside each ticker's history on which it has no bar.

    Gaps between consecutive bars are expanded to calendar days and matched
    against the market calendar, so only days inside gaps are generated.
    """
    nxt = F.lead("date").over(by_ticker())
    gaps = (
        silver.select("ticker", "date")
        .withColumn("next_date", nxt)
        .where(F.datediff(F.col("next_date"), F.col("date")) > 1)
    )
    candidates = gaps.select(
        "ticker",
        F.explode(
            F.sequence(F.date_add(F.col("date"), 1), F.date_sub(F.col("next_date"), 1))
        ).alias("date"),
    )
    return candidates.join(F.broadcast(market_days(silver)), "date").select("ticker", "date")


def delivery_lag_stats(landed: DataFrame, late_days: int = 7) -> DataFrame:
    """Per ticker: calendar days from bar date to landing (UTC), and late rows."""
    lag = F.datediff(utc_date("fetched_at"), F.col("bar_date"))
    staged = _dated(landed).withColumn("lag_days", lag)
    return staged.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("lag_days").alias("min_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        F.avg("lag_days").alias("avg_lag_days"),
        F.count_if(F.col("lag_days") > late_days).alias("n_late"),
    )


def monthly_volume_reconciliation(silver: DataFrame, monthly: DataFrame) -> DataFrame:
    """Months where gold volume differs from summed silver volume (empty when correct)."""
    daily = silver.groupBy("ticker", "year", "month").agg(F.sum("volume").alias("daily_volume"))
    stored = monthly.select("ticker", "year", "month", "monthly_volume")
    both = daily.join(stored, ["ticker", "year", "month"], "full_outer")
    differs = (
        F.col("daily_volume").isNull()
        | F.col("monthly_volume").isNull()
        | (F.col("daily_volume") != F.col("monthly_volume"))
    )
    return both.where(differs).select("ticker", "year", "month", "daily_volume", "monthly_volume")


def watchlist_coverage(watch: DataFrame, landed: DataFrame) -> DataFrame:
    """Hygiene of each watch-list: entries, blanks, symbols, repeats, unknowns.

    An entry is one position of a list; rows repeating a position are copies
    and count once.
    """
    entries = watch.dropDuplicates(["watchlist_id", "position"]).withColumn(
        "sym", normalised_symbol("symbol")
    )
    counts = entries.groupBy("watchlist_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.col("sym") == "").alias("n_blank"),
    )
    symbols = entries.where(F.col("sym") != "").select("watchlist_id", "sym").distinct()
    delivered = landed.select(F.col("ticker").alias("sym")).distinct()
    flagged = symbols.join(delivered.withColumn("known", F.lit(True)), "sym", "left")
    per_list = flagged.groupBy("watchlist_id").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.count_if(F.col("known").isNull()).alias("n_unknown"),
    )
    out = counts.join(per_list, "watchlist_id", "left").fillna(0, ["n_symbols", "n_unknown"])
    non_blank = F.col("n_entries") - F.col("n_blank")
    return out.select(
        "watchlist_id",
        "n_entries",
        "n_blank",
        "n_symbols",
        (non_blank - F.col("n_symbols")).alias("n_repeated"),
        "n_unknown",
    )


__all__ = [
    "duplicate_bar_report",
    "revision_report",
    "ohlc_consistency_check",
    "missing_trading_days",
    "delivery_lag_stats",
    "monthly_volume_reconciliation",
    "watchlist_coverage",
    "market_days",
]


def split_events(landed: DataFrame, min_ratio: float = 1.5) -> DataFrame:
    """Days on which a symbol split or consolidated, with the implied ratio.

    On the delivery cleaning keeps for each symbol and day, compare the
    day-over-day change of the raw close with that of the adjusted close.
    Market moves cancel out of ``adjusted change / raw change``; a split
    shows as a ratio near its factor (2 for two-for-one) and a
    consolidation as its inverse.  Days whose ratio is at least
    ``min_ratio`` (or at most its inverse) are reported; dividends and
    revisions move the ratio far less.
    """
    usable = usable_bars(landed)
    best = usable.groupBy("ticker", "date").agg(
        F.max(F.struct(*PREFERENCE, "raw_close")).alias("b")
    )
    bars = best.select(
        "ticker", "date", F.col("b.raw_close").alias("raw_close"), F.col("b.close").alias("adj_close")
    )
    w = by_ticker()
    raw_change = F.try_divide(F.col("raw_close"), F.lag("raw_close").over(w))
    adj_change = F.try_divide(F.col("adj_close"), F.lag("adj_close").over(w))
    staged = bars.withColumns(
        {"previous_close": F.lag("raw_close").over(w), "ratio": F.try_divide(adj_change, raw_change)}
    )
    events = staged.where((F.col("ratio") >= min_ratio) | (F.col("ratio") <= 1.0 / min_ratio))
    kind = F.when(F.col("ratio") >= 1, F.lit("split")).otherwise(F.lit("consolidation"))
    return events.select(
        "ticker",
        "date",
        "previous_close",
        F.col("raw_close").alias("close"),
        F.round("ratio", 4).alias("ratio"),
        kind.alias("kind"),
    )


def consecutive_runs(runs: DataFrame) -> DataFrame:
    """Each finished run with the finished one before it of the same watch-list.

    A run that stopped delivered only part of its symbols, which would read as
    bars withdrawn; it is passed over.
    """
    order = Window.partitionBy("watchlist_id").orderBy("started_at", "run_id")
    paired = runs.where(F.col("finished_at").isNotNull()).select("watchlist_id", "run_id", F.lag("run_id").over(order).alias("previous_run_id"))
    return paired.where(F.col("previous_run_id").isNotNull())


def run_diff(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """What changed between consecutive whole deliveries of each watch-list.

    Each run's usable bars (one per symbol and day, the delivery cleaning
    prefers) are compared with the previous run's: ``added`` when only the
    later run has the bar, ``withdrawn`` when only the earlier one does,
    ``revised`` when the unadjusted close or the volume differ.  Unchanged
    bars are not listed.  Every bar meets at most one partner per side, so
    the comparison is an equi-join with no fan-out.
    """
    usable = usable_bars(landed)
    per_run = usable.groupBy("run_id", "ticker", "date").agg(
        F.max(F.struct(*PREFERENCE, "raw_close")).alias("b")
    ).select("run_id", "ticker", "date", F.col("b.raw_close").alias("close"), F.col("b.volume").alias("volume"))
    pairs = consecutive_runs(runs)
    later = per_run.join(pairs, "run_id")
    earlier = per_run.withColumnRenamed("run_id", "previous_run_id").join(pairs, "previous_run_id").select(
        "watchlist_id",
        "run_id",
        "previous_run_id",
        "ticker",
        "date",
        F.col("close").alias("previous_close"),
        F.col("volume").alias("previous_volume"),
    )
    both = later.join(earlier, ["watchlist_id", "run_id", "previous_run_id", "ticker", "date"], "full_outer")
    change = (
        F.when(F.col("previous_volume").isNull() & F.col("previous_close").isNull(), F.lit("added"))
        .when(F.col("volume").isNull() & F.col("close").isNull(), F.lit("withdrawn"))
        .when(
            ~F.col("close").eqNullSafe(F.col("previous_close"))
            | ~F.col("volume").eqNullSafe(F.col("previous_volume")),
            F.lit("revised"),
        )
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "watchlist_id",
        "run_id",
        "previous_run_id",
        "ticker",
        "date",
        "change",
        "previous_close",
        "close",
        "previous_volume",
        "volume",
    )
