"""Near-duplicate vectors through inverted lists of product-quantised residuals."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmap.llm.components import connected_components
from filingmap.llm.vectors import cluster, matrix, nearest, sample, usable

# Vectors that the lists and codes are fitted on; every vector is then indexed.
FITTED_ON = 16_384
PER_LIST, MOST_LISTS = 512, 4096
SUBSPACES, CODES = 8, 64
# Vectors of a list and vectors looking into it that one task compares at a time.
BLOCK, LOOKING = 4096, 16_384


class ResidualCodes:
    """Coarse lists, and codes for what remains after subtracting a list's centre.

    ``reach`` is the distance between two unit vectors at the least cosine.
    """

    def __init__(self, points: np.ndarray, lists: int, cosine: float):
        self.centres = cluster(points, lists)
        residuals = points - self.centres[nearest(points, self.centres)]
        self.parts = np.array_split(np.arange(points.shape[1]), min(SUBSPACES, points.shape[1]))
        self.books = [cluster(residuals[:, part], CODES) for part in self.parts]
        self.reach = float(np.sqrt(2 - 2 * cosine))

    def closeness(self, points: np.ndarray) -> np.ndarray:
        """Larger for nearer centres: half of what the squared distance falls short of a constant."""
        return points @ self.centres.T - (self.centres**2).sum(1) / 2

    def lists(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's own list, and for every list whether the point looks into it.

        Between two points within reach, the lead of one centre over another changes by at most
        reach times the distance of the centres, so at least one point looks into the other's list.
        """
        close = self.closeness(points)
        home = close.argmax(1)
        square = (self.centres**2).sum(1)
        apart = np.sqrt((square[home, None] + square - 2 * self.centres[home] @ self.centres.T).clip(0))
        return home, close >= close.max(1, keepdims=True) - self.reach * apart / 2 - 1e-9

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes, and the distance between each residual and what its codes stand for."""
        codes = np.stack([nearest(residuals[:, part], book) for part, book in zip(self.parts, self.books, strict=True)],
                         axis=1)
        meant = np.concatenate([book[codes[:, i]] for i, book in enumerate(self.books)], axis=1)
        return codes, np.linalg.norm(residuals - meant, axis=1)

    def distances(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of each residual to each code row, summed from one table a subspace."""
        total = np.zeros((len(residuals), len(codes)))
        for i, (part, book) in enumerate(zip(self.parts, self.books, strict=True)):
            table = ((residuals[:, None, part] - book[None]) ** 2).sum(2)
            total += table[:, codes[:, i]]
        return np.sqrt(total)


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after linking the nodes ``a[k]`` and ``b[k]``; each node's entry is the smallest of its group.

    Only roots are hung below others, so all that joined a group earlier moves with it.
    """
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _unit(column: pd.Series) -> np.ndarray:
    values = matrix(column)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _linked_pairs(index: ResidualCodes, number: int, inside: np.ndarray, looking: np.ndarray,
                  cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of linked rows of ``looking`` and ``inside``, a list's vectors."""
    codes, error = index.encode(inside - index.centres[number])
    for start in range(0, len(looking), 256):
        part = looking[start:start + 256]
        # Codes are off by a known distance, so no vector within reach is ruled out.
        near = index.distances(part - index.centres[number], codes) <= index.reach + error + 1e-9
        i, j = np.nonzero(near)
        for at in range(0, len(i), 100_000):
            a, b = i[at:at + 100_000], j[at:at + 100_000]
            linked = np.einsum("ij,ij->i", part[a], inside[b]) >= cosine
            yield a[linked] + start, b[linked]


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vec_id, embedding``.

    Two vectors are linked when their cosine, in double precision, is at least
    ``cosine``. NULL and zero vectors, those with NULL or infinite components
    and those of another length than most link with nothing.

    Equal vectors are first reduced to one, with their number. Each vector looks
    into its own list and all others that a linked vector may plausibly lie in;
    distances from code tables rule out most of a list and true cosines decide
    the rest. Lists are compared in blocks of bounded size, and a block returns
    counts and one root for each linked vector, not its pairs.
    """
    copies = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")]
    nonzero = F.exists("embedding", lambda x: x != 0)
    classes = (usable(embeddings).where(nonzero).select("vec_id", "embedding", *copies).groupBy("h1", "h2")
               .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n"), F.first("embedding").alias("embedding"))
               .checkpoint())
    none = embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    _, fitted_on = sample(classes, FITTED_ON)
    if not len(fitted_on):
        return none
    width = fitted_on.shape[1]
    lists = min(MOST_LISTS, -(-classes.count() // PER_LIST))
    fitted_on = fitted_on / np.linalg.norm(fitted_on, axis=1, keepdims=True)
    index = embeddings.sparkSession.sparkContext.broadcast(ResidualCodes(fitted_on, lists, cosine))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                home, looks = index.value.lists(_unit(batch.embedding))
                yield batch.assign(home=home, looks=[np.flatnonzero(x).tolist() for x in looks])

    placed = classes.where(F.size("embedding") == width).select("vec_id", "n", "embedding").mapInPandas(
        place, "vec_id long, n long, embedding array<float>, home int, looks array<int>").checkpoint()
    looking = placed.withColumn("list", F.explode("looks"))
    # At most MOST_LISTS rows: how many blocks each list and those looking into it are cut into.
    sizes = F.broadcast(looking.groupBy("list").agg(
        F.ceil(F.sum((F.col("home") == F.col("list")).cast("int")) / BLOCK).alias("blocks"),
        F.ceil(F.count("*") / LOOKING).alias("parts")).where("blocks > 0"))
    row = ["vec_id", "n", "embedding", "home", "looks"]
    inside = (placed.withColumn("list", F.col("home")).join(sizes, "list")
              .select(*row, "list", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"),
                      F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    looking = (looking.join(sizes, "list")
               .select(*row, "list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                       F.pmod(F.xxhash64("vec_id"), "parts").alias("part"))
               .toDF(*row, "list", "block", "part"))  # columns of its own, to tell it from the other side

    def compare(key: tuple, held: pd.DataFrame, seeking: pd.DataFrame) -> pd.DataFrame:
        number = int(key[0])
        if not len(held) or not len(seeking):
            return pd.DataFrame({"vec_id": [], "n_links": [], "root": []})
        ids = np.unique(np.concatenate([held.vec_id, seeking.vec_id]))
        to, by = np.searchsorted(ids, held.vec_id), np.searchsorted(ids, seeking.vec_id)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        looks_back = [set(x) for x in held.looks]
        homes = seeking.home.to_numpy()
        for i, j in _linked_pairs(index.value, number, _unit(held.embedding), _unit(seeking.embedding), cosine):
            other = by[i] != to[j]
            i, j = i[other], j[other]
            np.add.at(links, by[i], held.n.to_numpy()[j])
            # Where the held vector does not look into the other's list, the link is counted for both here.
            alone = np.fromiter((homes[a] not in looks_back[b] for a, b in zip(i, j, strict=True)), bool, len(i))
            np.add.at(links, to[j[alone]], seeking.n.to_numpy()[i[alone]])
            root = joined(root, by[i], to[j])
        used = (links > 0) | (root != np.arange(len(ids)))
        return pd.DataFrame({"vec_id": ids[used], "n_links": links[used], "root": ids[root[used]]})

    cell = ["list", "block", "part"]
    found = (inside.groupBy(*cell).cogroup(looking.groupBy(*cell))
             .applyInPandas(compare, "vec_id long, n_links long, root long").checkpoint())
    components = connected_components(found.select("vec_id", "root"))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    known = (classes.join(counts, "vec_id", "left")
             .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select("h1", "h2", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    return (embeddings.select("vec_id", *copies).join(known, ["h1", "h2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))
