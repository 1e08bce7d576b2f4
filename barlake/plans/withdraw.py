"""Taking back what faulty fetch runs landed.

The tables move to a new version built without these runs, all at once, and
the version before stays stored.  The landed files are never changed: the
withdrawn rows are copied aside, from where they can be landed again.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.plans.versioned import VersionedWarehouse
from barlake.sources.layers import scan_prefix

#: Which runs were withdrawn or landed again, in order.
LOG = "run_id long, withdrawn boolean, version int"

PRICES = ("open", "high", "low", "close")


def _apart(old: str, new: str, margin: float = 1e-9) -> str:
    return f"abs({old} - {new}) > {margin} * greatest(abs({old}), abs({new}))"


def changed_by_withdrawal(before: DataFrame, after: DataFrame) -> DataFrame:
    """Bars of silver that are gone, or whose values now come from another delivery."""
    bar = F.struct(*PRICES, "volume")
    both = before.select("ticker", "date", bar.alias("old")).join(after.select("ticker", "date", bar.alias("new")), ["ticker", "date"], "left")
    replaced = " or ".join(["old.volume <> new.volume", *(_apart(f"old.{name}", f"new.{name}") for name in PRICES)])
    effect = F.when(F.col("new").isNull(), "removed").when(F.expr(replaced), "replaced")
    return both.select(
        "ticker", "date", effect.alias("effect"), F.col("old.close").alias("old_close"), F.col("new.close").alias("new_close"),
        F.col("old.volume").alias("old_volume"), F.col("new.volume").alias("new_volume"),
    ).where("effect is not null")


def withdrawn_runs(house: VersionedWarehouse) -> set[int]:
    """The runs whose rows the published tables leave out."""
    log = scan_prefix(house.spark, f"{house.root}/withdrawals", StructType.fromDDL(LOG))
    last = log.groupBy("run_id").agg(F.max_by("withdrawn", "version").alias("withdrawn"))
    return {row["run_id"] for row in last.where("withdrawn").collect()}


def _publish(house: VersionedWarehouse, landed: DataFrame, without: set[int], changed: set[int], at) -> int:
    """Publish a version that leaves out ``without``, and log what became of the ``changed`` runs."""
    version = max(house.versions()) + 1
    house.refresh(landed.where(~F.col("run_id").isin(list(without))), version, at)
    entries = [(run, run in without, version) for run in sorted(changed)]
    house.spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{house.root}/withdrawals")
    return version


def withdraw_runs(house: VersionedWarehouse, landed: DataFrame, runs: Collection[int], at) -> DataFrame:
    """Publish the tables without what ``runs`` landed and return the bars this changes.

    ``landed`` is all that was ever landed; runs withdrawn earlier stay
    withdrawn.  Withdrawing the same runs again changes nothing.
    """
    out = withdrawn_runs(house)
    old, new = house.stored("silver", house.published_version()), set(runs) - out
    if not new:
        return changed_by_withdrawal(old, old)
    aside = landed.where(F.col("run_id").isin(list(new))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    aside.partitionBy("run_id").parquet(f"{house.root}/set-aside")
    return changed_by_withdrawal(old, house.stored("silver", _publish(house, landed, out | new, new, at)))


def land_again(house: VersionedWarehouse, landed: DataFrame, runs: Collection[int], at) -> None:
    """Publish the tables with the withdrawn ``runs`` taken in again; other withdrawn runs stay out."""
    out = withdrawn_runs(house)
    if back := out & set(runs):
        _publish(house, landed, out - back, back, at)
