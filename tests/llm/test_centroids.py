"""Clusters in whole numbers against a plain loop over Python's integers."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from filingmap.llm.centroids import bisectors, cluster_vectors, nearest_by_tournament

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def expected(vectors: dict[int, list[float]], clusters: int, rounds: int, scale: int) -> dict:
    points = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    order = sorted(points, key=lambda i: hashlib.sha256(f"7:{i}".encode()).hexdigest())
    centres = [points[i] for i in order[:clusters]]

    def assign():
        return {i: min((sum((a - b)**2 for a, b in zip(p, c, strict=True)), n) for n, c in enumerate(centres))
                for i, p in points.items()}

    for _ in range(rounds):
        owner = assign()
        for n in range(len(centres)):
            own = [points[i] for i in points if owner[i][1] == n]
            if own:
                centres[n] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return {i: (n, d, centres[n]) for i, (d, n) in assign().items()}


def test_clusters_equal_a_plain_loop(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(220, 4)).astype(np.float32)
    points[50:60] = points[3]
    points[60:120] = np.round(points[60:120])  # on a grid, so that many distances are equal
    rows = [(i, p.tolist(), "mine") for i, p in enumerate(points)]
    odd = [(900, None, "x"), (901, [1.0] * 3, "x"), (902, [float("inf")] * 4, "x"), (903, [None] * 4, None),
           (904, [1e30] * 4, "x")]
    found = cluster_vectors(spark.createDataFrame(rows + odd, SCHEMA), 7, rounds=3, width=4, scale=8, seed=7).collect()
    want = expected({i: p.tolist() for i, p in enumerate(points)}, 7, 3, 8)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in found} == want
    assert {r.inertia for r in found} == {sum(d for _, d, _ in want.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for n, d, _ in want.values() if n == r.cluster)


def test_few_repeated_and_no_vectors(spark):
    rows = [(1, [0.5, 0.5], "a"), (1, [0.5, 0.5], "a"), (2, [3.0, 0.0], "b")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = cluster_vectors(table, 40, width=2).collect()
    assert sorted((r.vec_id, r.distance) for r in found) == [(1, 0), (1, 0), (2, 0)]
    assert cluster_vectors(table.where(F.lit(False)), 40, width=2).collect() == []


def test_equal_distances_go_to_the_smaller_number():
    centres = np.array([[4, 0], [0, 0], [0, 4], [4, 4], [2, 2]])
    points = np.array([[2, 0], [0, 2], [2, 2], [3, 3], [1, 1], [2, 5]])  # most lie midway between centres
    distances = ((points[:, None] - centres)**2).sum(2)
    assert nearest_by_tournament(points, *bisectors(centres)).tolist() == distances.argmin(1).tolist()
