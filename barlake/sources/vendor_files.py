"""The vendor's own download files: CSV, one symbol each, with headers that differ.

A file lies in a folder named after its symbol (``symbol=0417/...csv``) and does
not name it elsewhere, except perhaps in its header.  Files are read in one scan
per header layout, so their number does not matter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.sources.layers import concat_parts

COLUMNS = ("ticker", "date", "open", "high", "low", "close", "adj_close", "volume")

#: How the files write what is not a plain value.
CSV = {"nullValue": "", "emptyValue": '""', "nanValue": "NaN"}


@dataclass(frozen=True)
class Delivery:
    """Bars of all files that could be read, and the paths of those that could not."""

    bars: DataFrame
    unreadable: DataFrame


def header_fields(line: Column) -> Column:
    """The columns a header line names, as they are called here.

    Case does not matter, ``('Close', 'ABCD')`` is ``close``, and the date
    column may be called ``Price``.
    """
    plain = F.regexp_replace(line, r"""\(\s*'([^']*)'\s*,\s*'[^']*'\s*\)""", "$1")
    names = F.split(F.lower(F.regexp_replace(plain, r'["\r\x{FEFF}]', "")), ",")
    tidy = F.transform(names, lambda name: F.regexp_replace(F.trim(name), r"\s+", "_"))
    return F.transform(tidy, lambda name: F.when(name == "price", "date").otherwise(name))


def file_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, fields)`` of every file below ``folder``; ``fields`` is NULL without a usable header."""
    options = {"pathGlobFilter": "*.{csv,txt}", "recursiveFileLookup": "true"}
    files = spark.read.format("binaryFile").options(**options).load(folder).select("path", F.col("_metadata.file_path").alias("file"))
    lines = spark.read.options(**options).text(folder).select("value", F.col("_metadata.file_path").alias("file"))
    fields = header_fields(F.col("value"))
    complete = F.array_sort(fields) == F.array(*(F.lit(name) for name in sorted(COLUMNS[1:])))
    headers = lines.where(complete).groupBy("file").agg(F.min(fields).alias("fields"))
    return files.join(headers, "file", "left").select("path", "fields")


def land_vendor_files(spark: SparkSession, folder: str) -> Delivery:
    """All rows of the files below ``folder`` with uniform column names, repeats kept.

    Dates stay the text delivered.  A file whose header does not name every
    column is left out and reported; one without a single byte is passed over.
    """
    layouts = file_layouts(spark, folder).checkpoint()
    kinds = {f.name: f.dataType.simpleString() for f in schemas.LANDED.fields}
    parts = [spark.createDataFrame([], ", ".join(f"{name} {kinds[name]}" for name in COLUMNS))]
    grouped = layouts.where(F.col("fields").isNotNull()).groupBy("fields").agg(F.collect_list("path").alias("paths"))
    for row in grouped.collect():
        schema = ", ".join(f"{name} {kinds[name]}" for name in row["fields"])
        reader = spark.read.schema(f"{schema}, symbol string").options(header=True, basePath=folder, **CSV)
        date = F.when(F.col("date") == CSV["emptyValue"], "").otherwise(F.col("date"))
        parts.append(reader.csv(row["paths"]).withColumnRenamed("symbol", "ticker").withColumn("date", date).select(*COLUMNS))
    return Delivery(concat_parts(parts), layouts.where(F.col("fields").isNull()).select("path"))
