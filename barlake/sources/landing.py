"""The landing zone: vendor bars, fetch runs and watch-lists.

Every reader declares its schema, so a vendor file that drifts fails at
read time instead of silently changing types downstream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed vendor bars (one row per delivered bar, repeats and all)."""
    return spark.read.schema(schemas.LANDED).parquet(path)


def read_fetch_runs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.FETCH_RUNS).parquet(path)


def read_watch_symbols(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.WATCH_SYMBOLS).parquet(path)


@dataclass(frozen=True)
class Landing:
    """The three landing tables of one warehouse root."""

    bars: DataFrame
    runs: DataFrame
    watch: DataFrame


def open_landing(spark: SparkSession, root: str) -> Landing:
    """Open ``vendor_bars``, ``fetch_runs`` and ``watch_symbols`` under ``root``."""
    root = root.rstrip("/")
    return Landing(
        bars=read_landed(spark, f"{root}/vendor_bars.parquet"),
        runs=read_fetch_runs(spark, f"{root}/fetch_runs.parquet"),
        watch=read_watch_symbols(spark, f"{root}/watch_symbols.parquet"),
    )


def normalise_vendor_columns(delivery: DataFrame, ticker: str | None = None) -> DataFrame:
    """Flat, lower-case column names for a vendor delivery, optionally tagged.

    A two-level header arrives as labels such as ``('Close', 'T0')``; only
    the field part is kept.  The date column may be named ``Date`` or
    ``Price``; both become ``date``.  With ``ticker`` the symbol is added as
    a column (for per-symbol files that do not carry it).
    """
    names = [_field_name(c) for c in delivery.columns]
    out = delivery.toDF(*names)
    if ticker is not None:
        out = out.withColumn("ticker", F.lit(ticker))
    return out


def _field_name(label: str) -> str:
    text = label.strip()
    if text.startswith("(") and text.endswith(")"):
        text = text[1:-1].split(",")[0].strip().strip("'\"")
    lowered = text.lower()
    return "date" if lowered in ("date", "price") else lowered
