"""Bringing the layers up to date with one fetch run by its changes alone.

A bar's averages and volatility look back 30 bars.  The windows of a symbol
are therefore resumed from the 30 stored bars before its first changed one,
and what comes out is compared with the stored rows.  The rows that differ are
the feed of the run: readers with a copy of their own follow by it, and only
the partitions it touches are written again.  These are single years of a
symbol, or groups of symbols where there are too many symbols for a folder each.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake import schemas
from barlake.functions import utc_timestamp
from barlake.operators.clean import clean_bars, preference_key
from barlake.operators.indicators import to_gold_daily, to_silver
from barlake.operators.resample import monthly_bars
from barlake.plans.progress import applied_runs, mark_applied
from barlake.plans.refresh import LayerPaths, build_silver_table
from barlake.plans.staging import Writer, finish_replacement, replace_partitions
from barlake.sources.layers import GROUP, read_layer, ticker_group, with_group, write_gold_daily, write_gold_monthly, write_silver

#: Bars before the first changed one that the longest window and the return in it look back on.
LOOKBACK = 30

KEY = ["ticker", "date"]
VALUES = [name for name in schemas.GOLD_DAILY.fieldNames() if name not in (*KEY, "ingestion_timestamp")]
YEARS = ("ticker", "year")
GROUPS = (GROUP,)


def build_layers(spark: SparkSession, landed: DataFrame, paths: LayerPaths, at, by: Sequence[str] = YEARS) -> None:
    """Silver and gold over the landed bars, laid out so that the partitions named by ``by`` can be replaced.

    ``YEARS`` gives every year of a symbol a folder; ``GROUPS`` a fixed number of folders to all symbols.
    """
    build_silver_table(landed, paths.silver, at, partition_by=by)
    silver = read_layer(spark, paths.silver, schemas.SILVER)
    write_gold_daily(to_gold_daily(silver), paths.gold_daily, by)
    write_gold_monthly(monthly_bars(silver), paths.gold_monthly, by[:1])


def changed_bars(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Delivered bars that are new, or that cleaning prefers to the stored ones."""
    held = stored.select(*KEY, preference_key().alias("held"))
    known = delivered.withColumn("offered", preference_key()).join(held, KEY, "left")
    return known.where("held is null or offered > held").select(*delivered.columns)


def resumed_rows(stored: DataFrame, changed: DataFrame, at, lookback: int = LOOKBACK) -> DataFrame:
    """Enriched daily rows of every changed symbol from its first changed bar on."""
    since = changed.groupBy("ticker").agg(F.min("date").alias("since"))
    bars = stored.select(*changed.columns).join(since, "ticker")
    back = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("date")))
    before = bars.where("date < since").withColumn("back", back).where(F.col("back") <= lookback).drop("back")
    kept = bars.where("date >= since").join(changed.select(*KEY), KEY, "left_anti")
    around = before.unionByName(kept).drop("since").unionByName(changed)
    return to_gold_daily(to_silver(around, at)).join(since, "ticker").where("date >= since").drop("since")


def _same(new: Column, old: Column, kind: str) -> Column:
    if kind != "double":
        return new.eqNullSafe(old)
    near = F.abs(new - old) <= 1e-9 * F.greatest(F.lit(1.0), F.abs(new), F.abs(old))
    return new.eqNullSafe(old) | F.coalesce(near, F.lit(False))


def differing_rows(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Enriched daily rows that ``stored`` lacks (``change`` is inserted) or holds with other values (updated)."""
    old = stored.select(*KEY, F.struct(*VALUES).alias("old"))
    kinds = dict(rows.dtypes)
    same = F.lit(True)
    for name in VALUES:
        same &= _same(F.col(name), F.col(f"old.{name}"), kinds[name])
    change = F.when(F.col("old").isNull(), "inserted").when(~same, "updated").alias("change")
    return rows.join(old, KEY, "left").select(*KEY, change, *VALUES).where("change is not null")


def deliver_changes(
    spark: SparkSession, landed: DataFrame, run_id: int, paths: LayerPaths, at, by: Sequence[str] = YEARS
) -> DataFrame:
    """Merge the rows of ``run_id`` into layers that :func:`build_layers` made with the same ``by``; return the run's feed.

    The feed is stored before anything changes.  Asked for a run again, this
    returns the stored feed, after finishing what a stop left undone.
    """
    write_daily, write_bars, write_months = _writers(by)
    finish_replacement(spark, paths.gold_daily, schemas.GOLD_DAILY, write_daily)
    finish_replacement(spark, paths.silver, schemas.SILVER, write_bars)
    finish_replacement(spark, paths.gold_monthly, schemas.GOLD_MONTHLY, write_months)
    path, stored, merged = paths.changes(run_id), f"{paths.progress}/changes-stored", f"{paths.progress}/changes-merged"
    gold = read_layer(spark, paths.gold_daily, schemas.GOLD_DAILY)
    if run_id not in applied_runs(spark, stored):
        delivered = clean_bars(landed.where(F.col("run_id") == F.lit(run_id)))
        changed = changed_bars(gold, delivered).checkpoint()
        differing_rows(resumed_rows(gold, changed, at), gold).write.mode("overwrite").parquet(path)
        mark_applied(spark, stored, run_id)
    feed = spark.read.schema(_feed_schema()).parquet(path)
    if run_id not in applied_runs(spark, merged):
        _merge(spark, feed, paths, at, by)
        mark_applied(spark, merged, run_id)
    return feed


def _feed_schema() -> str:
    kinds = {field.name: field.dataType.simpleString() for field in schemas.GOLD_DAILY.fields}
    return ", ".join(["ticker string", "date date", "change string", *(f"{name} {kinds[name]}" for name in VALUES)])


def _stored(spark: SparkSession, path: str, schema: StructType, by: Sequence[str]) -> DataFrame:
    """A layer with all columns it is partitioned by."""
    return read_layer(spark, path, with_group(schema) if GROUP in by else schema)


def _merge(spark: SparkSession, feed: DataFrame, paths: LayerPaths, at, by: Sequence[str]) -> None:
    """Replace the partitions that the feed touches in all three layers."""
    write_daily, write_bars, write_months = _writers(by)
    touched = feed.select("*", ticker_group()).select(*by).distinct()
    gold = _stored(spark, paths.gold_daily, schemas.GOLD_DAILY, by).join(touched, list(by), "left_semi")
    new = feed.drop("change").withColumn("ingestion_timestamp", utc_timestamp(at))
    kept = gold.join(feed.select(*KEY), KEY, "left_anti").select(*schemas.GOLD_DAILY.fieldNames())
    # In date order, so that monthly means add up as in a rebuild.
    rows = kept.unionByName(new).repartition("ticker").sortWithinPartitions(*KEY)
    rows = replace_partitions(rows, paths.gold_daily, write_daily)
    silver = replace_partitions(rows.select(*schemas.SILVER.fieldNames()), paths.silver, write_bars)
    monthly = _stored(spark, paths.gold_monthly, schemas.GOLD_MONTHLY, by)
    monthly = monthly.join(touched.select(by[0]).distinct(), by[0], "left_semi").join(touched, list(by), "left_anti")
    months = monthly.select(*schemas.GOLD_MONTHLY.fieldNames()).unionByName(monthly_bars(silver))
    replace_partitions(months, paths.gold_monthly, write_months)


def _writers(by: Sequence[str]) -> tuple[Writer, Writer, Writer]:
    """What replaces partitions of gold daily, silver and gold monthly."""
    if GROUP not in by:
        return _write_daily, _write_silver, _write_monthly
    return tuple(partial(write, partition_by=by, mode="dynamic") for write in (write_gold_daily, write_silver, write_gold_monthly))


def _write_daily(rows: DataFrame, path: str) -> None:
    write_gold_daily(rows.repartition(*YEARS), path, YEARS, mode="dynamic")


def _write_silver(rows: DataFrame, path: str) -> None:
    write_silver(rows.repartition(*YEARS), path, YEARS, mode="dynamic")


def _write_monthly(rows: DataFrame, path: str) -> None:
    write_gold_monthly(rows, path, mode="dynamic")
