"""Layers built once per landing snapshot and shared by every report.

Reports read silver and gold, not the landing zone: deriving them means
scanning and deduplicating every landed copy, which should happen once per
refresh, not once per question.  A snapshot is identified by a fingerprint
of the landed files (path, size and modification time, listed by Spark
itself) and the load stamp.  The first caller builds silver, gold daily and
gold monthly into a fresh folder of the shared work area and then appends a
commit marker naming it; readers only use folders named by a marker, so a
build that stopped part-way is never read.  New or replaced landed files
change the fingerprint and lead to a new build.

The tables are clustered by ticker and sorted by date within files, so
ticker and date filters skip row groups; they are not split into one folder
per ticker, which keeps the file count proportional to the data, not to the
number of symbols.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import layers
from barlake.operators.indicators import to_gold_daily
from barlake.operators.resample import monthly_bars
from barlake.plans.workspace import shared_root
from barlake.sources.layers import is_missing_path

#: Part of every snapshot's key: raise it when silver or gold come to hold something else.
LAYOUT = 2


def snapshot_fingerprint(spark: SparkSession, path: str) -> str:
    """Order-free fingerprint of every file under ``path`` (name, size, mtime)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length", "modificationTime")
    )
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"),
        F.max("modificationTime").cast("long").alias("t"),
    ).first()
    return f"{row['n']}-{row['h']}-{row['t']}"


@dataclass(frozen=True)
class Snapshot:
    """Folders of one committed build."""

    build: str

    @property
    def silver(self) -> str:
        return f"{self.build}/silver"

    @property
    def gold_daily(self) -> str:
        return f"{self.build}/gold_daily"

    @property
    def gold_monthly(self) -> str:
        return f"{self.build}/gold_monthly"


def _write_clustered(df: DataFrame, path: str) -> None:
    order = ["ticker", "date"] if "date" in df.columns else ["ticker", "year", "month"]
    df.repartition("ticker").sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)


class MaterialisedLayers:
    """Silver and gold of one landing snapshot, built on first use."""

    def __init__(self, spark: SparkSession, landed: DataFrame, landed_path: str, at):
        self.spark = spark
        self.landed = landed
        self.at = at
        identity = f"{snapshot_fingerprint(spark, landed_path)}|{at}|{LAYOUT}"
        key = hashlib.sha256(identity.encode()).hexdigest()[:24]
        self.root = f"{shared_root(spark)}/barlake/layers/{key}"
        self._snapshot: Snapshot | None = None

    @property
    def marker(self) -> str:
        return f"{self.root}/_committed"

    def _committed(self) -> Snapshot | None:
        try:
            row = self.spark.read.schema("build string").parquet(self.marker).first()
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return None
        return Snapshot(row["build"]) if row is not None else None

    def snapshot(self) -> Snapshot:
        if self._snapshot is None:
            self._snapshot = self._committed() or self._build()
        return self._snapshot

    def _build(self) -> Snapshot:
        snap = Snapshot(f"{self.root}/build-{uuid.uuid4().hex[:12]}")
        _write_clustered(layers.silver(self.landed, self.at), snap.silver)
        silver = self.spark.read.schema(schemas.SILVER).parquet(snap.silver)
        _write_clustered(to_gold_daily(silver), snap.gold_daily)
        _write_clustered(monthly_bars(silver), snap.gold_monthly)
        self.spark.createDataFrame([(snap.build,)], "build string").write.mode("append").parquet(self.marker)
        return snap

    def silver(self) -> DataFrame:
        return self.spark.read.schema(schemas.SILVER).parquet(self.snapshot().silver)

    def gold_daily(self) -> DataFrame:
        return self.spark.read.schema(schemas.GOLD_DAILY).parquet(self.snapshot().gold_daily)

    def gold_monthly(self) -> DataFrame:
        return self.spark.read.schema(schemas.GOLD_MONTHLY).parquet(self.snapshot().gold_monthly)
