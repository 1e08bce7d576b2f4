"""Per-ticker window indicators: returns, moving averages, volatility.

Every window here is partitioned by ticker and ordered by date, so the lag
and all trailing frames share one exchange and one sort.  A ticker holds at
most one bar per day after cleaning, so a window partition is bounded by the
calendar span of the history, not by the amount of data landed.

Frames count bars, not calendar days, and include partial frames near the
start of a history; indicators are always computed on full history and only
filtered by date afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions import utc_timestamp


def by_ticker() -> WindowSpec:
    """Bars of one ticker in date order."""
    return Window.partitionBy("ticker").orderBy("date")


def trailing(bars: int) -> WindowSpec:
    """The current bar and the ``bars - 1`` before it, same ticker."""
    return by_ticker().rowsBetween(1 - bars, Window.currentRow)


def add_daily_return(bars: DataFrame) -> DataFrame:
    """``daily_return``: change from the previous bar's close, over that close.

    NULL on a ticker's first bar and after a zero close; spans calendar gaps.
    """
    previous = F.lag("close").over(by_ticker())
    return bars.withColumn("daily_return", F.try_divide(F.col("close") - previous, previous))


def add_bar_attributes(bars: DataFrame, at) -> DataFrame:
    """Price range, weekday (1 = Sunday .. 7 = Saturday), calendar columns, load stamp."""
    return bars.withColumns(
        {
            "year": F.year("date"),
            "month": F.month("date"),
            "price_range": F.col("high") - F.col("low"),
            "day_of_week": F.dayofweek("date"),
            "ingestion_timestamp": utc_timestamp(at),
        }
    )


def to_silver(clean: DataFrame, at) -> DataFrame:
    """Silver rows from deduplicated bars: returns and bar attributes added."""
    enriched = add_bar_attributes(add_daily_return(clean), at)
    return enriched.select(*schemas.SILVER.fieldNames())


def add_moving_averages(
    df: DataFrame, sizes: Sequence[int] = (7, 30), column: str = "close", prefix: str = "ma_"
) -> DataFrame:
    """Mean of ``column`` over trailing frames of ``sizes`` bars."""
    return df.withColumns({f"{prefix}{n}": F.avg(column).over(trailing(n)) for n in sizes})


def add_rolling_volatility(
    df: DataFrame, sizes: Sequence[int] = (7, 30), prefix: str = "volatility_"
) -> DataFrame:
    """Sample standard deviation of daily returns over trailing frames.

    NULL values are skipped; NULL with fewer than two returns in the frame.
    Not annualised.
    """
    return df.withColumns(
        {f"{prefix}{n}": F.stddev_samp("daily_return").over(trailing(n)) for n in sizes}
    )


def to_gold_daily(silver: DataFrame) -> DataFrame:
    """Gold daily rows: silver plus 7/30-bar moving averages and volatility."""
    out = add_rolling_volatility(add_moving_averages(silver))
    return out.select(*schemas.GOLD_DAILY.fieldNames())


def long_moving_averages(silver: DataFrame, sizes: Sequence[int] = (20, 50, 200)) -> DataFrame:
    """ticker, date, close and longer trailing moving averages of close."""
    out = add_moving_averages(silver.select("ticker", "date", "close"), sizes)
    return out.select("ticker", "date", "close", *[f"ma_{n}" for n in sizes])
