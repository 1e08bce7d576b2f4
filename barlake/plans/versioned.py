"""A warehouse whose tables change together: every refresh is a version of its own.

Silver and both gold tables keep one partition per version.  What readers query
by name are views on the published version, and a single small file says which
one that is.  Writing that file switches all tables at once; until then a new
version, finished or not, is invisible.

Versions are bucketed by ticker, so everything that works ticker by ticker,
such as building gold from the stored silver, reads them without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake import schemas
from barlake.operators.clean import clean_bars
from barlake.operators.indicators import to_gold_daily, to_silver
from barlake.operators.resample import monthly_bars
from barlake.sources.layers import is_missing_path

TABLES = {"silver": schemas.SILVER, "gold_daily": schemas.GOLD_DAILY, "gold_monthly": schemas.GOLD_MONTHLY}


def buckets_for(landed: DataFrame, rows: int = 500_000) -> int:
    """Buckets that take about ``rows`` landed rows each, so that a task can sort one in memory."""
    return max(8, -(-landed.count() // rows))


@dataclass(frozen=True)
class VersionedWarehouse:
    """Tables ``silver``, ``gold_daily`` and ``gold_monthly`` of the database ``name``, stored below ``root``.

    One refresh runs at a time.  ``buckets`` is the number of files per table
    and version; :func:`buckets_for` finds it for a landing zone.  It holds from
    the creation of the tables on.
    """

    spark: SparkSession
    root: str
    name: str
    buckets: int = 64

    @property
    def _published(self) -> str:
        return f"{self.root}/published"

    def table(self, table: str) -> DataFrame:
        """A table as published now."""
        return self.spark.table(f"{self.name}.{table}")

    def stored(self, table: str, version: int) -> DataFrame:
        """A table of any stored version, published or not."""
        return self.spark.table(f"{self.name}.{table}_versions").where(F.col("version") == version).drop("version")

    def published_version(self) -> int | None:
        """The version that readers get, if there is one."""
        try:
            return self.spark.read.schema("version int, step long").parquet(self._published).agg(F.max_by("version", "step")).first()[0]
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return None

    def versions(self) -> list[int]:
        """Versions that are stored whole, whether they were published or not."""
        held = None
        for table in TABLES:
            rows = self.spark.sql(f"SHOW PARTITIONS {self.name}.{table}_versions").collect()
            own = {int(row["partition"].removeprefix("version=")) for row in rows}
            held = own if held is None else held & own
        return sorted(held)

    def create(self) -> None:
        """Create the database and its tables where they are missing."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name}")
        for table, schema in TABLES.items():
            columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name}.{table}_versions ({columns}, version INT) USING parquet "
                f"PARTITIONED BY (version) CLUSTERED BY (ticker) SORTED BY ({_order(schema)}) INTO {self.buckets} BUCKETS "
                f"LOCATION '{self.root}/{table}'"
            )

    def _write(self, table: str, version: int, rows: DataFrame) -> None:
        """Store a table of a version, replacing what an earlier attempt left of it.

        ``rows`` lie together by ticker already, as in a bucket.
        """
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.name}.{table}_versions PARTITION (version = {version}) SELECT * FROM {{rows}}",
            rows=rows.select(*TABLES[table].fieldNames()),
        )

    def build_silver(self, landed: DataFrame, version: int, at) -> None:
        """Store silver of a version that is not published; its gold is then missing until built."""
        self.remove(version)
        bars = clean_bars(landed).repartition(self.buckets, "ticker")
        self._write("silver", version, to_silver(bars, at))

    def build_gold(self, version: int) -> None:
        """Store both gold tables of a version from its stored silver."""
        silver = self.stored("silver", version)
        self._write("gold_daily", version, to_gold_daily(silver))
        self._write("gold_monthly", version, monthly_bars(silver))

    def publish(self, version: int) -> None:
        """Let readers of all tables have this version from now on; also goes back to an earlier one."""
        if version not in self.versions():
            raise ValueError(f"version {version} is not stored whole")
        self.spark.range(1).select(
            F.lit(version).alias("version"), (F.unix_micros(F.current_timestamp())).alias("step")
        ).coalesce(1).write.mode("append").parquet(self._published)
        for table, schema in TABLES.items():
            columns = ", ".join(f"`{name}`" for name in schema.fieldNames())
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.name}.{table} AS SELECT {columns} FROM {self.name}.{table}_versions "
                f"WHERE version = (SELECT max_by(version, step) FROM parquet.`{self._published}`)"
            )

    def refresh(self, landed: DataFrame, version: int, at) -> None:
        """Build a version from the landed bars and publish it; after a stop, call it again."""
        self.build_silver(landed, version, at)
        self.build_gold(version)
        self.publish(version)

    def remove(self, version: int) -> None:
        """Give up a version that is not published.  Its files stay until the storage's lifecycle rules expire them."""
        if version == self.published_version():
            raise ValueError(f"version {version} is being read")
        for table in TABLES:
            self.spark.sql(f"ALTER TABLE {self.name}.{table}_versions DROP IF EXISTS PARTITION (version = {version})")


def _order(schema: StructType) -> str:
    return "ticker, date" if "date" in schema.fieldNames() else "ticker, year, month"
