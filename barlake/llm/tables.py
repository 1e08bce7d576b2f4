"""Reading tables, keeping intermediate ones, and walking texts in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barlake.plans.workspace import fresh_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared work folder and read back.

    Later steps start from the files, so a lost executor costs a re-read and
    not the work before it.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, label)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def stored_meanwhile(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A :func:`stored` for tables that nothing reads after the block, which then removes the folders it made."""
    made = []

    def keep(df: DataFrame, label: str) -> DataFrame:
        folder = fresh_folder(spark, label)
        made.append(folder)
        df.write.option("compression", "zstd").parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)

    try:
        yield keep
    finally:
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column end to end, and each row's bounds in them (null: empty)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = column.buffers()
    at = np.frombuffer(bounds, np.int64, len(column) + 1, column.offset * 8)
    if data is None:
        return np.zeros(0, np.uint8), at
    return np.frombuffer(data, np.uint8), at


def slices(bounds: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive rows whose units number at most ``most`` together (a longer row alone)."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = int(np.searchsorted(bounds, bounds[row] + most, side="right")) - 1
        end = max(end, row + 1)
        yield row, end
        row = end
