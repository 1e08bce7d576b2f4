"""Centroid clustering against plain numpy, odd vectors included."""

import hashlib
import math

import numpy as np
import pytest

from barlake.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def expected(rows, size, clusters, rounds, scale):
    """Ids, clusters and distances of the usable vectors, and the final centroids."""
    usable = [(i, [math.floor(float(np.float32(x)) * scale) for x in v]) for i, v in rows if _fits(v, size)]
    usable.sort(key=lambda row: (row[0] is None, hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(), row[1]))
    centroids = [list(v) for _, v in usable[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        held = {}
        for _, v in usable:
            held.setdefault(near(v)[1], []).append(v)
        for n, members in held.items():
            centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    return sorted(((i is None, i or 0), near(v)[1], near(v)[0]) for i, v in usable), centroids


def _fits(vector, size):
    return vector is not None and len(vector) == size and all(x is not None and math.isfinite(x) and abs(x) < 1000 for x in vector)


@pytest.mark.parametrize("columns", [2, 5])
def test_equals_a_plain_computation(spark, columns):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=5).tolist()) for i in range(300)]
    rows += rows[:7] + [(400 + i, [0.5] * 5) for i in range(40)]  # repeated rows, and many equal vectors
    rows += [(None, [0.1] * 5), (500, None), (501, []), (502, [1.0] * 4), (503, [1.0] * 4 + [None])]
    rows += [(504, [math.nan] * 5), (505, [math.inf] + [0.0] * 4), (506, [3e38] * 5), (507, [0.0] * 5)]
    table = spark.createDataFrame([(i, v, "other") for i, v in rows], SCHEMA).repartition(5)
    found = cluster_vectors(table, size=5, clusters=4, rounds=6, columns=columns)
    want, centroids = expected(rows, 5, 4, 6, 1024)
    assert found.centroids.tolist() == centroids
    assert sorted(((r.vec_id is None, r.vec_id or 0), r.cluster, r.distance) for r in found.assigned.collect()) == want


def test_fewer_vectors_than_clusters_and_none(spark):
    two = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [0.0, 1.0], "")], SCHEMA)
    assert {r.distance for r in cluster_vectors(two, size=2).assigned.collect()} == {0}
    nothing = cluster_vectors(two.limit(0), size=2)
    assert nothing.assigned.columns == ["vec_id", "cluster", "distance"] and nothing.assigned.count() == 0
