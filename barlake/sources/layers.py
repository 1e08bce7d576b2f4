"""Layer tables on storage: partitioned writers, scans and catalog names.

Writers choose their overwrite mode per write (never on the session): bronze
replaces only the tickers it writes, silver and gold replace the
whole table.  Rows are clustered by the partition columns and sorted by date
before writing, so each partition folder gets few files whose row groups
carry tight date ranges for later pushdown.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from barlake import schemas


def is_missing_path(error: AnalysisException) -> bool:
    """True when a read failed only because the path does not exist (yet)."""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_layer(
    spark: SparkSession, path: str, schema: StructType, base_path: str | None = None
) -> DataFrame:
    """Scan a Hive-partitioned Parquet tree with a declared schema.

    Partition columns named in ``schema`` are taken from folder names with
    the declared type, so ``ticker=0417`` stays the text ``0417``.  With
    ``base_path``, ``path`` may be one partition's sub-folder and the
    partition value is still recovered from its name.
    """
    reader = spark.read.schema(schema)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path).select(*schema.fieldNames())


def scan_prefix(spark: SparkSession, prefix: str, schema: StructType) -> DataFrame:
    """Every ``*.parquet`` file under ``prefix``, read with ``schema``.

    Other files (notes, markers) are ignored and empty folders add nothing;
    a prefix holding no Parquet file gives an empty table with the declared
    columns.  On object stores an empty prefix does not exist at all, so a
    missing prefix also reads as an empty table.
    """
    reader = spark.read.schema(schema).option("pathGlobFilter", "*.parquet")
    try:
        scanned = reader.parquet(prefix)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)
    return scanned.select(*schema.fieldNames())


def recover_partition_column(
    spark: SparkSession, root: str, schema: StructType, sub_folder: str | None = None
) -> DataFrame:
    """Read a tree whose files lack their partition columns.

    The columns come back from folder names, typed by ``schema``.  Reading
    ``sub_folder`` (a path below ``root``) returns only that partition, still
    with its partition value, because ``root`` is used as the base path.
    """
    if sub_folder is None:
        return read_layer(spark, root, schema)
    return read_layer(spark, sub_folder, schema, base_path=root)


#: A partition column for tables with very many tickers: each of its folders holds the rows of several.
GROUP = "ticker_group"


def ticker_group(groups: int = 1_024) -> Column:
    """The folder a ticker's rows lie in where a table is partitioned by :data:`GROUP`."""
    return F.pmod(F.xxhash64("ticker"), F.lit(groups)).cast("int").alias(GROUP)


def with_group(schema: StructType) -> StructType:
    """``schema`` as it is stored in a table partitioned by :data:`GROUP`."""
    return StructType([*schema.fields, StructField(GROUP, IntegerType())])


def _write_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str], mode: str
) -> None:
    order = [*partition_by, *(["date"] if "date" in df.columns else [])]
    if GROUP in partition_by:
        df = df.select("*", ticker_group()).repartition(GROUP)
        order.insert(1, "ticker")
    ordered = df.sortWithinPartitions(*order)
    (
        ordered.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*partition_by)
        .parquet(path)
    )


#: Numbers the landings of a symbol in bronze; the greatest is the one that holds.
LANDING = "landing"


def write_bronze(bars: DataFrame, path: str, place: Column | int = 0) -> None:
    """Land bronze rows, replacing the history of every ticker present in ``bars``.

    Tickers not in ``bars`` keep what they had, so a symbol skipped by a run
    keeps its previous history.  A landing is a partition of its own that takes
    the place of the ticker's earlier ones, so many runs can be written at once:
    ``place`` then gives the order of their rows' runs.
    """
    number = F.lit(time.time_ns() // 1000) + place
    numbered = bars.select(*schemas.BRONZE.fieldNames(), number.cast("long").alias(LANDING))
    _write_partitioned(numbered.repartition("ticker", LANDING), path, ["ticker", LANDING], "dynamic")


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """The rows that each ticker's latest landing left in bronze."""
    stored = read_layer(spark, path, StructType([*schemas.BRONZE.fields, StructField(LANDING, LongType())]))
    latest = stored.groupBy("ticker").agg(F.max(LANDING).alias(LANDING))
    return stored.join(latest, ["ticker", LANDING], "left_semi").select(*schemas.BRONZE.fieldNames())


def write_silver(
    silver: DataFrame,
    path: str,
    partition_by: Sequence[str] = ("ticker", "year"),
    mode: str = "static",
) -> None:
    """Write silver partitioned by ticker and year by default.

    ``mode="static"`` replaces the whole table; ``"dynamic"`` replaces only
    the partitions present in ``silver`` (incremental refreshes).
    """
    _write_partitioned(silver.select(*schemas.SILVER.fieldNames()), path, list(partition_by), mode)


def write_gold_daily(
    gold: DataFrame, path: str, partition_by: Sequence[str] = ("ticker",), mode: str = "static"
) -> None:
    """Write the enriched daily table partitioned by ticker (whole table by default)."""
    _write_partitioned(gold.select(*schemas.GOLD_DAILY.fieldNames()), path, list(partition_by), mode)


def write_gold_monthly(
    monthly: DataFrame, path: str, partition_by: Sequence[str] = ("ticker",), mode: str = "static"
) -> None:
    """Write the monthly table partitioned by ticker (whole table by default), one file per ticker."""
    clustered = monthly.select(*schemas.GOLD_MONTHLY.fieldNames()).repartition("ticker")
    _write_partitioned(clustered, path, list(partition_by), mode)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Replace the quarantine table (rejected landed rows with their reason)."""
    rejected.select(*schemas.QUARANTINE.fieldNames()).write.mode("overwrite").parquet(path)


def register_gold(
    spark: SparkSession,
    daily_path: str,
    monthly_path: str,
    daily_name: str = "gold_daily_enriched",
    monthly_name: str = "gold_monthly_aggregates",
) -> list[str]:
    """Register both gold folders as external, ticker-partitioned SQL tables.

    Partitions are recovered from the folders right away, so a SQL count
    over a name sees every ticker.  A table already registered at its folder
    stays and only has its partitions brought up to date; one at another folder
    is re-pointed.  A managed table of that name is left alone and reported as
    an error, because dropping it would delete its data.
    """
    for name, path, schema in (
        (daily_name, daily_path, schemas.GOLD_DAILY),
        (monthly_name, monthly_path, schemas.GOLD_MONTHLY),
    ):
        _register_external(spark, name, path, schema, ["ticker"])
    return [daily_name, monthly_name]


def _register_external(
    spark: SparkSession, name: str, path: str, schema: StructType, partition_by: list[str]
) -> None:
    if spark.catalog.tableExists(name):
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name in ('Type', 'Location')").collect()
        known = {row["col_name"]: row["data_type"].strip() for row in described}
        if known.get("Type", "").upper() != "EXTERNAL":
            raise ValueError(f"table {name} exists and is not an external table")
        if known.get("Location", "").removeprefix("file:") == path.removeprefix("file:"):
            spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{location}'"
    )
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def concat_parts(parts: Iterable[DataFrame]) -> DataFrame:
    """``UNION ALL`` by column name; duplicates stay, missing columns become NULL.

    Column order follows the first part, then columns first seen in later
    parts.
    """
    parts = list(parts)
    if not parts:
        raise ValueError("concat_parts needs at least one part")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_parts(spark: SparkSession, paths: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Landed part files whose columns differ, read as one table by column name.

    One multi-file scan with ``mergeSchema``: columns are matched by name,
    a column missing from a file reads as NULL there, and repeated rows
    stay.  With ``schema`` the result has exactly those columns, in order.
    """
    merged = spark.read.option("mergeSchema", "true").parquet(*paths)
    if schema is None:
        return merged
    present = set(merged.columns)
    return merged.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def row_count(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row: ``name`` under ``column``, and the number of rows of ``df`` as ``n_rows``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias(column), "n_rows")


def audit_row(name: str, df: DataFrame) -> DataFrame:
    """One-row summary of a layer: its name, row count and column list."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("layer"),
        F.col("n_rows"),
        F.array(*[F.lit(c) for c in df.columns]).alias("columns"),
    )
