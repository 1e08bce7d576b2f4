"""The daily refresh: landed bars to silver, gold and quarantine, then the catalog.

Each layer is written once and the next is computed from what was written,
so a failed step is retried from the stored layer instead of recomputing
the whole lineage, and no step writes a path it reads.  Row counts are
collected with ``observe`` while the data is written, without extra scans.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import layers
from barlake.operators.clean import rejection_reason
from barlake.operators.indicators import to_gold_daily
from barlake.operators.resample import monthly_bars
from barlake.plans.staging import forget_replacement
from barlake.sources.layers import (
    audit_row,
    concat_parts,
    read_layer,
    register_gold,
    row_count,
    write_gold_daily,
    write_gold_monthly,
    write_quarantine,
    write_silver,
)

log = logging.getLogger(__name__)

DAILY_NAME = "gold_daily_enriched"
MONTHLY_NAME = "gold_monthly_aggregates"


@dataclass(frozen=True)
class LayerPaths:
    """Folders of every layer below one warehouse root."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/raw/bronze"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/raw/quarantine"

    @property
    def silver(self) -> str:
        return f"{self.root}/processed/silver"

    @property
    def staged(self) -> str:
        """Clean bars on their way to gold; not split into folders, and not read by anything else."""
        return f"{self.root}/processed/staged"

    @property
    def gold_daily(self) -> str:
        return f"{self.root}/curated/daily_enriched"

    @property
    def gold_monthly(self) -> str:
        return f"{self.root}/curated/monthly_aggregates"

    @property
    def bar_store(self) -> str:
        return f"{self.root}/store/bars"

    def changes(self, run_id: int) -> str:
        return f"{self.root}/changes/run-{run_id}"

    @property
    def downloads(self) -> str:
        return f"{self.root}/raw/downloads"

    @property
    def profiles(self) -> str:
        return f"{self.root}/raw/profiles"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    @property
    def progress(self) -> str:
        return f"{self.root}/_progress"


def _count(name: str) -> tuple[Observation, object]:
    observation = Observation(name)
    return observation, F.count(F.lit(1)).alias("rows")


def _store_counts(spark: SparkSession, counts: dict[str, int], path: str | None) -> None:
    """Keep row counts as a one-row table, replacing those of the run before."""
    if path:
        row = spark.range(1).select(*(F.lit(count).cast("long").alias(name) for name, count in counts.items()))
        row.coalesce(1).write.mode("overwrite").parquet(path)


def build_silver_table(
    landed: DataFrame, path: str, at, report: str | None = None, partition_by: Sequence[str] = ("ticker", "year")
) -> dict[str, int]:
    """Write silver over ``landed``; returns rows read and rows written, and stores them at ``report``."""
    forget_replacement(landed.sparkSession, path)
    read_obs, read_count = _count("landed_read")
    written_obs, written_count = _count("silver_written")
    observed = landed.observe(read_obs, read_count)
    silver = layers.silver(observed, at).observe(written_obs, written_count)
    write_silver(silver, path, partition_by)
    counts = {"read": read_obs.get["rows"], "written": written_obs.get["rows"]}
    log.info("silver: %(read)d landed rows read, %(written)d bars written", counts)
    _store_counts(landed.sparkSession, counts, report)
    return counts


def build_quarantine_table(landed: DataFrame, path: str, report: str | None = None) -> dict[str, int]:
    """Write the rejected landed rows with their reasons.

    Returns how many rows were read, passed on and quarantined, each counted
    for itself, and stores these at ``report``.  Rows that are neither passed
    on nor quarantined would be lost, so they end the job.
    """
    seen, kept = Observation("landed_checked"), F.col("reason").isNull()
    checked = rejection_reason(landed).observe(
        seen, F.count("*").alias("read"), F.count_if(kept).alias("passed")
    )
    written, count = _count("quarantined")
    write_quarantine(checked.where(~kept).observe(written, count), path)
    counts = {"read": seen.get["read"], "passed": seen.get["passed"], "quarantined": written.get["rows"]}
    _store_counts(landed.sparkSession, counts, report)
    if counts["read"] != counts["passed"] + counts["quarantined"]:
        raise RuntimeError(f"landed rows went missing: {counts}")
    return counts


def build_gold_tables(spark: SparkSession, silver_path: str, daily_path: str, monthly_path: str) -> None:
    """Write both gold tables from the stored silver table."""
    silver = read_layer(spark, silver_path, schemas.SILVER)
    write_gold_daily(to_gold_daily(silver), daily_path)
    write_gold_monthly(monthly_bars(silver), monthly_path)


def daily_refresh(spark: SparkSession, landed: DataFrame, paths: LayerPaths, at) -> DataFrame:
    """Rebuild quarantine, silver and both gold tables, register gold, report rows.

    Returns one row per layer (landed, quarantined, silver, gold_daily,
    gold_monthly) with its row count, read from the written tables.
    Running it again over the same input rewrites identical tables.
    """
    build_silver_table(landed, paths.silver, at, paths.report("silver_rows"))
    build_quarantine_table(landed, paths.quarantine, paths.report("quarantine_rows"))
    build_gold_tables(spark, paths.silver, paths.gold_daily, paths.gold_monthly)
    register_gold(spark, paths.gold_daily, paths.gold_monthly, DAILY_NAME, MONTHLY_NAME)
    layers_written = [
        ("landed", landed),
        ("quarantined", read_layer(spark, paths.quarantine, schemas.QUARANTINE)),
        ("silver", read_layer(spark, paths.silver, schemas.SILVER)),
        ("gold_daily", spark.table(DAILY_NAME)),
        ("gold_monthly", spark.table(MONTHLY_NAME)),
    ]
    return concat_parts(row_count(df, "layer", name) for name, df in layers_written)


def layer_audit(
    landed: DataFrame,
    at=None,
    silver: DataFrame | None = None,
    gold_daily: DataFrame | None = None,
    gold_monthly: DataFrame | None = None,
) -> DataFrame:
    """Row count and column list of every layer from landing to gold.

    Stored layers may be passed in; any layer not given is derived from
    ``landed`` (stamped with ``at``) without writing.
    """
    if silver is None:
        silver = layers.silver(landed, at)
    if gold_daily is None:
        gold_daily = layers.gold_daily(landed, at)
    if gold_monthly is None:
        gold_monthly = layers.gold_monthly(landed, at)
    return concat_parts(
        [
            audit_row("landed", landed),
            audit_row("silver", silver),
            audit_row("gold_daily", gold_daily),
            audit_row("gold_monthly", gold_monthly),
        ]
    )


def registered_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Row count a plain SQL count returns for each registered table name."""
    return concat_parts(
        spark.sql(f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}") for name in names
    )
