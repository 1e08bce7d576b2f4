"""Declared schemas of every table the warehouse reads or writes.

Reading with a declared schema (instead of inference) keeps symbols such as
``0417`` as text when they come back from folder names, turns an empty folder
into an empty table, and makes a drifting vendor file fail loudly.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per bar delivered by the market-data vendor, in landing order.
LANDED = _schema(
    ("ticker", StringType()),
    ("date", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
    ("run_id", LongType()),
    ("fetched_at", TimestampType()),
)

FETCH_RUNS = _schema(
    ("run_id", LongType()),
    ("watchlist_id", LongType()),
    ("run_date", DateType()),
    ("trigger", StringType()),
    ("started_at", TimestampType()),
    ("finished_at", TimestampType()),
)

WATCH_SYMBOLS = _schema(
    ("watchlist_id", LongType()),
    ("position", IntegerType()),
    ("symbol", StringType()),
    ("added_at", TimestampType()),
)

# Bronze: one fetch run's delivery for its watch-list, prices adjusted, date as text.
BRONZE = _schema(
    ("ticker", StringType()),
    ("date", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
)

# Silver: one clean, adjusted bar per ticker and date.
SILVER = _schema(
    ("ticker", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("daily_return", DoubleType()),
    ("price_range", DoubleType()),
    ("day_of_week", IntegerType()),
    ("ingestion_timestamp", TimestampType()),
)

GOLD_DAILY = StructType(
    SILVER.fields
    + _schema(
        ("ma_7", DoubleType()),
        ("ma_30", DoubleType()),
        ("volatility_7", DoubleType()),
        ("volatility_30", DoubleType()),
    ).fields
)

GOLD_MONTHLY = _schema(
    ("ticker", StringType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("monthly_open", DoubleType()),
    ("monthly_high", DoubleType()),
    ("monthly_low", DoubleType()),
    ("monthly_close", DoubleType()),
    ("monthly_volume", LongType()),
    ("avg_daily_return", DoubleType()),
    ("monthly_volatility", DoubleType()),
    ("trading_days", LongType()),
    ("monthly_return", DoubleType()),
)

# Landed rows that cleaning rejects, with the first reason that applies.
QUARANTINE = StructType(LANDED.fields + [StructField("reason", StringType(), True)])

# Merged bar store kept current run by run.
BAR_STORE = _schema(
    ("ticker", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("run_id", LongType()),
    ("fetched_at", TimestampType()),
)

INGEST_STATUS = _schema(
    ("ticker", StringType()),
    ("n_rows", LongType()),
    ("status", StringType()),
)

LAYER_AUDIT = StructType(
    [
        StructField("layer", StringType(), False),
        StructField("n_rows", LongType(), True),
        StructField("columns", ArrayType(StringType()), True),
    ]
)

__all__ = [
    "LANDED",
    "FETCH_RUNS",
    "WATCH_SYMBOLS",
    "BRONZE",
    "SILVER",
    "GOLD_DAILY",
    "GOLD_MONTHLY",
    "QUARANTINE",
    "BAR_STORE",
    "INGEST_STATUS",
    "LAYER_AUDIT",
]
