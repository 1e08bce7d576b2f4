"""Exact k-means over vectors cut into blocks of columns.

Components are whole numbers, so sums and distances do not depend on how the
work is split.  A task holds some columns of some vectors and the same columns
of all centroids.  Each round

1. every column block finds its part of all distances,
2. the parts of a vector are added up, and the nearest centroid is chosen,
3. every column block moves its own slice of the centroids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.tables import stored

#: Components from here on are left out: squared distances would not fit 64 bits.
LARGEST = 2.0**27

TILES = "chunk long, block int, ids array<bigint>, numbers binary"
NEAREST = "chunk long, clusters array<int>, distances array<bigint>"


@dataclass(frozen=True)
class Clustering:
    """``assigned`` (``vec_id``, ``cluster``, squared ``distance``) and the final centroids, one row each."""

    assigned: DataFrame
    centroids: np.ndarray


def usable_vectors(vectors: DataFrame, vec_id: str, vector: str, size: int, scale: int) -> DataFrame:
    """``(vec_id, vector)`` of the vectors with ``size`` components, all finite and small enough."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / scale, F.lit(False)))
    rows = vectors.where((F.size(vector) == size) & fits)
    return rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))


def _whole(column: pa.Array, scale: int) -> np.ndarray:
    """The vectors of a column, a row each, as whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat * scale).astype(np.int64).reshape(len(column), -1)


def _tiles(usable: DataFrame, scale: int, columns: int, rows: int = 4096) -> DataFrame:
    """Blocks of at most ``columns`` components of ``rows`` vectors; the first block of a chunk names its vectors."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                numbers = _whole(part.column(1), scale).astype("<i4")
                for block, first in enumerate(range(0, numbers.shape[1], columns)):
                    ids = None if block else part.column(0).to_pylist()
                    own = np.ascontiguousarray(numbers[:, first : first + columns]).tobytes()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([chunk]), pa.array([block], pa.int32()), pa.array([ids], pa.list_(pa.int64())), pa.array([own])],
                        ["chunk", "block", "ids", "numbers"],
                    )
                chunk += 1

    return usable.mapInArrow(each, TILES)


def _numbers(tile: bytes, width: int) -> np.ndarray:
    return np.frombuffer(tile, "<i4").reshape(-1, width).astype(np.int64)


def _nearest(tiles: DataFrame, centroids: np.ndarray, columns: int) -> DataFrame:
    """The nearest centroid of every vector (ties: the smaller number), a row per chunk."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = centroids[:, row["block"] * columns :][:, :columns]
                numbers = _numbers(row["numbers"], own.shape[1])
                found = np.stack([((numbers - centroid) ** 2).sum(1) for centroid in own], 1)
                yield pa.RecordBatch.from_arrays([pa.array([row["chunk"]]), pa.array([found.tobytes()])], ["chunk", "part"])

    def least(group: pa.Table) -> pa.Table:
        added = sum(np.frombuffer(part.as_py(), np.int64) for part in group.column("part")).reshape(-1, len(centroids))
        clusters = added.argmin(1)
        distances = added[np.arange(len(added)), clusters]
        return pa.table({
            "chunk": group.column("chunk").slice(0, 1),
            "clusters": pa.array([clusters.astype(np.int32)], pa.list_(pa.int32())),
            "distances": pa.array([distances], pa.list_(pa.int64())),
        })

    found = tiles.select("chunk", "block", "numbers").mapInArrow(parts, "chunk long, part binary")
    return found.groupBy("chunk").applyInArrow(least, NEAREST)


def _moved(tiles: DataFrame, nearest: DataFrame, centroids: np.ndarray, columns: int) -> np.ndarray:
    """Every centroid at the floor of its vectors' mean; centroids without vectors stay."""
    clusters, size = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros((clusters, size), np.int64), np.zeros((clusters, size), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                first = row["block"] * columns
                own = slice(first, min(first + columns, size))
                numbers, cluster = _numbers(row["numbers"], own.stop - first), np.array(row["clusters"])
                for number in np.unique(cluster):
                    held = numbers[cluster == number]
                    total[number, own] += held.sum(0)
                    members[number, own] += len(held)
        number, component = np.nonzero(members)
        cells = (number, component, total[number, component], members[number, component])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in cells], ["cluster", "component", "total", "members"])

    joined = tiles.select("chunk", "block", "numbers").join(nearest.select("chunk", "clusters"), "chunk")
    cells = joined.mapInArrow(sums, "cluster long, component long, total long, members long")
    slices = cells.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
    out = centroids.copy()
    for row in slices.select("cluster", "component", F.expr("(total - pmod(total, members)) div members").alias("mean")).collect():
        out[row["cluster"], row["component"]] = row["mean"]
    return out


def cluster_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", size: int = 64, clusters: int = 8,
    rounds: int = 10, scale: int = 1024, seed: str = "3", columns: int = 32,
) -> Clustering:
    """Vectors of ``size`` components grouped around ``clusters`` centroids.

    A component x counts as ``floor(scale * x)``.  Centroids start at the
    vectors whose SHA-256 of ``seed:vec_id`` is smallest and move ``rounds``
    times; then every vector is assigned once more.

    Left out are vectors of another size, with a null or non-finite
    component, or with one of 2**27 / ``scale`` or more in magnitude.  Rows
    that repeat an id are vectors of their own, rows without an id start no
    centroid while others are left, and fewer rows than ``clusters`` make
    fewer clusters.  An empty table gives an empty result; other columns are
    not read.

    Only the centroids reach the driver.  The blocks are kept by chunk on the
    executors' disks while the rounds run, so that a round moves distances and
    cluster numbers, but no vectors; lost ones are read again from storage.
    """
    usable = usable_vectors(vectors, vec_id, vector, size, scale)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = usable.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.floor(np.array([row["vector"] for row in starts]).reshape(-1, size) * scale).astype(np.int64)
    if not starts:
        return Clustering(usable.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids)

    tiles = stored(_tiles(usable, scale, columns), "vector-blocks")
    places = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = tiles.repartition(places, "chunk").persist(StorageLevel.DISK_ONLY)
    try:
        for _ in range(rounds):
            moved = _moved(kept, _nearest(kept, centroids, columns), centroids, columns)
            if (moved == centroids).all():
                break  # every further round would repeat this one
            centroids = moved
        named = kept.where("block = 0").select("chunk", "ids").join(_nearest(kept, centroids, columns), "chunk")
        rows = named.select(F.inline(F.arrays_zip("ids", "clusters", "distances"))).toDF("vec_id", "cluster", "distance")
        return Clustering(stored(rows, "clusters"), centroids)
    finally:
        kept.unpersist()
