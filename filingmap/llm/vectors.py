"""Shared steps for tables of vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that are not NULL and hold only finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.select("vec_id", "embedding").where(
        F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)


def sample(vectors: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of at most ``rows`` rows, chosen by a hash of their id."""
    found = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).toPandas()
    if not len(found):
        return np.empty(0, np.int64), np.empty((0, 0))
    width = found.embedding.map(len).mode()[0]
    found = found[found.embedding.map(len) == width]
    return found.vec_id.to_numpy(), matrix(found.embedding)


def matrix(column: pd.Series) -> np.ndarray:
    """Rows of a column of equally long arrays as double precision numbers."""
    return np.stack([np.asarray(v, np.float64) for v in column]) if len(column) else np.empty((0, 0))


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the centre nearest to each point."""
    return np.argmax(points @ centres.T - (centres**2).sum(1) / 2, axis=1)


def cluster(points: np.ndarray, count: int, rounds: int = 6) -> np.ndarray:
    """Centres of ``count`` clusters, by k-means from evenly chosen starting points."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        owner = nearest(points, centres)
        size = np.bincount(owner, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, owner, points)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    return centres
