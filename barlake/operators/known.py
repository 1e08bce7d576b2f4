"""What was known at a moment: the latest bar that had landed when a fetch run started."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.clean import PREFERENCE, usable_bars
from barlake.operators.ingest import watchlist_symbols


def bars_known_at_run(landed: DataFrame, runs: DataFrame, watch: DataFrame) -> DataFrame:
    """Per run and watched symbol, the latest clean bar from rows landed before the run started.

    Deliveries and run starts are put in one order of time and passed once,
    carrying the best bar so far: first hour by hour, then from hour to hour.
    A symbol that every run fetches is thus spread over the hours, of which a
    history has a bounded number.
    """
    best = F.max(F.struct("date", *PREFERENCE))
    hour = F.unix_seconds(F.date_trunc("hour", "time")).alias("hour")
    landings = usable_bars(landed).withColumnRenamed("fetched_at", "time").select("*", hour).drop("run_id")
    starts = runs.join(watchlist_symbols(watch), "watchlist_id").select(
        "ticker", F.col("started_at").alias("time"), "run_id", "run_date"
    ).select("*", hour)

    # In whole microseconds: what lands at the very moment of the start is not known yet.
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    landed_at = landings.groupBy("ticker", "hour", "time").agg(best.alias("best"))
    events = landed_at.join(starts.select("ticker", "hour").distinct(), ["ticker", "hour"], "left_semi")
    in_hour = F.max("best").over(earlier(["ticker", "hour"], F.unix_micros("time")))
    begun = events.unionByName(starts, allowMissingColumns=True).withColumn("same_hour", in_hour).where("run_id is not null").drop("best")

    hours = landings.groupBy("ticker", "hour").agg(best.alias("best"))
    so_far = F.max("best").over(earlier(["ticker"], "hour"))
    seen = hours.unionByName(begun, allowMissingColumns=True).withColumn("hours_before", so_far).where("run_id is not null")
    return seen.withColumn("known", F.greatest("same_hour", "hours_before")).select(
        "run_id", "ticker", F.col("known.date").alias("known_date"), F.col("known.close").alias("known_close"),
        F.datediff("run_date", "known.date").alias("days_old"),
    )
