"""Cluster vectors around centroids in whole numbers, so that every run gives the same groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmap.llm.vectors import usable
from filingmap.session import materialize

# Largest whole-number component: products of two vectors then stay exact in 64 bits.
LARGEST = 2**27


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normal and threshold of the plane midway between each pair of centroids.

    A point x is nearer to centroid b than to a where ``normals[a, b] @ x > thresholds[a, b]``.
    """
    length = (centroids**2).sum(1)
    return 2 * (centroids[None] - centroids[:, None]), length[None] - length[:, None]


def nearest_by_tournament(points: np.ndarray, normals: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Number of the centroid nearest to each point; of equally near ones, the smallest.

    Neighbours in the order of numbers meet, the loser of each sign test drops
    out, and the rest meet again, so k centroids take k - 1 tests a point. The
    first of a pair always has the smaller number and wins when the test gives zero.
    """
    standing = [np.full(len(points), number) for number in range(len(normals))]
    while len(standing) > 1:
        winners = []
        for first, second in zip(standing[::2], standing[1::2], strict=False):
            side = np.einsum("ij,ij->i", points, normals[first, second]) - thresholds[first, second]
            winners.append(np.where(side > 0, second, first))
        standing = winners + standing[len(standing) // 2 * 2:]
    return standing[0]


def whole_vectors(embeddings: DataFrame, width: int, scale: int) -> DataFrame:
    """``vec_id, point``: the vectors of ``width`` finite components, each turned into floor(scale * x)."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    in_range = F.forall("embedding", lambda x: F.abs(x.cast("double")) * scale < LARGEST)
    return (usable(embeddings).where((F.size("embedding") == width) & in_range)
            .select("vec_id", scaled.cast("array<int>").alias("point")))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def cluster_vectors(embeddings: DataFrame, clusters: int, rounds: int = 5, width: int = 64, scale: int = 256,
                    seed: int = 0) -> DataFrame:
    """Assign every vector to the nearest of up to ``clusters`` centroids.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia, centroid``:
    the squared distance, its sum over the cluster and over all vectors, and
    the components of the cluster's centroid, all in whole numbers.

    Centroids start as the vectors whose ids have the smallest SHA-256 of
    ``seed:vec_id``. Each round assigns all vectors, then moves every centroid
    to the floor of its vectors' mean; one without vectors stays. Of equally
    near centroids, the smaller number wins. Repeated rows count each, and with
    fewer rows than ``clusters`` each row starts a centroid. Vectors take no
    part that are NULL, have another length than ``width``, hold a NULL or
    infinite component, or one of 2**27 / scale or more. No vectors give no rows.

    Each round reads the vectors once; only sums per cluster leave a task.
    """
    vectors = materialize(whole_vectors(embeddings, width, scale), "whole-vectors")
    spark = embeddings.sparkSession
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.orderBy(start.asc_nulls_last(), "point").limit(clusters).collect()
    centroids = np.array([row.point for row in chosen], np.int64).reshape(-1, width)
    if not chosen:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid array<long>")
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    shared = spark.sparkContext.broadcast((centroids, *bisectors(centroids)))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centres, *planes = shared.value
        for batch in batches:
            if len(batch):
                points = _matrix(batch.point)
                cluster = nearest_by_tournament(points, *planes)
                yield batch[["vec_id"]].assign(cluster=cluster, distance=((points - centres[cluster])**2).sum(1))

    assigned = materialize(vectors.mapInPandas(assign, "vec_id long, cluster int, distance long"), "clustered-vectors")
    # One row a cluster.
    totals = {row.cluster: row.total for row in
              assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    described = spark.createDataFrame(
        [(number, total, sum(totals.values()), centroids[number].tolist()) for number, total in totals.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round."""
    shared = vectors.sparkSession.sparkContext.broadcast(bisectors(centroids))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if len(batch):
                points = _matrix(batch.point)
                cluster = nearest_by_tournament(points, *shared.value)
                np.add.at(total, cluster, points)
                count += np.bincount(cluster, minlength=len(count))
        held = np.flatnonzero(count)
        if len(held):
            yield pd.DataFrame({"cluster": held, "n": count[held], "total": list(total[held])})

    parts = vectors.mapInPandas(add_up, "cluster int, n long, total array<long>")
    # As many rows as there are clusters and components.
    sums = (parts.select("cluster", "n", F.posexplode("total").alias("at", "total")).groupBy("cluster", "at")
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect())
    moved = centroids.copy()
    for row in sums:
        moved[row.cluster, row.at] = row.total // row.n
    return moved
