"""Exact search for the largest inner products with a paged metric tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingmap.llm.vectors import cluster, matrix, nearest, sample, usable

# Vectors the upper nodes' centres come from; they also give each query a first bound.
ROUTING = 8192
# Vectors in a subtree and in a page, and queries that go down a subtree together.
SUBTREE, PAGE, TOGETHER = 16_384, 512, 2048
MOST_SUBTREES = 4096


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(((points - centre) ** 2).sum(1), 0))


def build_pages(ids: np.ndarray, points: np.ndarray) -> Iterator[tuple]:
    """Leaf pages of a subtree: centre, covering radius, and members with their distance to the centre."""
    centres = cluster(points, -(-len(points) // PAGE), rounds=3)
    owner = nearest(points, centres)
    for number, centre in enumerate(centres):
        members = np.flatnonzero(owner == number)
        for at in range(0, len(members), PAGE):
            rows = members[at:at + PAGE]
            apart = _distances(points[rows], centre)
            yield centre.tobytes(), float(apart.max()), ids[rows].tobytes(), points[rows].tobytes(), apart.tobytes()


def search(pages: list[tuple], ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> pd.DataFrame:
    """The k largest inner products of each query over the pages, if at least its ``floor``.

    A page within radius r of centre c can't hold a product above q.c + |q| r,
    and a member at distance p from c none above (|q|^2 + |x|^2 - (|q - c| - p)^2) / 2.
    Pages are visited from the highest bound down; those below a query's k-th
    best so far are skipped, and so are members that all queries exclude.
    """
    centres = np.stack([np.frombuffer(p[0]) for p in pages])
    radii = np.array([p[1] for p in pages])
    length = np.linalg.norm(queries, axis=1)
    to_centres = queries @ centres.T
    bounds = to_centres + length[:, None] * radii
    apart = np.sqrt(np.maximum(length[:, None]**2 + (centres**2).sum(1) - 2 * to_centres, 0))
    best = np.full((len(queries), k), -np.inf)
    floor = floor.copy()
    hits = []
    for page in np.argsort(-bounds.max(0), kind="stable"):
        active = np.flatnonzero(bounds[:, page] >= floor - 1e-6)
        if not len(active):
            continue
        members = np.frombuffer(pages[page][2], np.int64)
        points = np.frombuffer(pages[page][3]).reshape(-1, queries.shape[1])
        parents = np.frombuffer(pages[page][4])
        gap = np.abs(apart[active, page][:, None] - parents)
        limit = (length[active, None]**2 + (points**2).sum(1) - gap**2) / 2
        wanted = (limit >= floor[active, None] - 1e-6).any(0)
        members = members[wanted]
        scores = queries[active] @ points[wanted].T
        scores[ids[active][:, None] == members] = -np.inf
        i, j = np.nonzero((scores >= floor[active, None]) & (scores > -np.inf))
        hits.append((active[i], members[j], scores[i, j]))
        merged = np.concatenate([best[active], scores], axis=1)
        best[active] = -np.partition(-merged, k - 1, axis=1)[:, :k]
        floor[active] = np.maximum(floor[active], best[active].min(1))
    if not hits:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    query, member, score = map(np.concatenate, zip(*hits, strict=True))
    good = score >= floor[query]
    found = pd.DataFrame({"query_id": ids[query[good]], "vec_id": member[good], "score": score[good].astype(np.int64)})
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)


def largest_products(embeddings: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row.

    ``embeddings`` holds ``vec_id, embedding``; components become
    floor(scale * x), so products are exact integers. Returns ``query_id, rank,
    vec_id, score``, with ties to the smaller vec_id and a row never found for
    itself; with ``k`` rows or fewer, each query gets all others. NULL vectors, those with NULL or infinite components and those of
    another length than most take no part.

    Vectors go to the subtree with the nearest centre, large subtrees are cut,
    and each is written as pages. Blocks of queries then meet every subtree, so
    the work is the number of queries times the number of rows, less what the
    bounds save; no task holds more than one subtree and one block.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    whole = usable(embeddings).select("vec_id", scaled.alias("embedding"))
    result = "query_id long, vec_id long, score long"
    routing_ids, routing = sample(whole, ROUTING)
    width = routing.shape[1]
    vectors = whole.where(F.size("embedding") == width)
    count = vectors.count()
    spark = embeddings.sparkSession
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    centres = cluster(routing, min(MOST_SUBTREES, -(-count // SUBTREE)), rounds=3)
    shared = spark.sparkContext.broadcast((routing_ids, routing, centres))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(node=nearest(matrix(batch.embedding), shared.value[2]))

    routed = vectors.mapInPandas(route, "vec_id long, embedding array<double>, node int").checkpoint()
    # At most MOST_SUBTREES rows: the number of each centre's first subtree, and of its subtrees.
    cuts, subtrees = [], 0
    for node, rows in sorted((r.node, r["count"]) for r in routed.groupBy("node").count().collect()):
        cuts.append((node, subtrees, -(-rows // SUBTREE)))
        subtrees += cuts[-1][2]
    cuts = F.broadcast(spark.createDataFrame(cuts, "node int, first long, cuts long"))

    def paged(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pages = list(build_pages(rows.vec_id.to_numpy(), matrix(rows.embedding)))
        return pd.DataFrame(pages, columns=["centre", "radius", "ids", "points", "parents"]).assign(
            subtree=key[0])

    pages = (routed.join(cuts, "node")
             .select("vec_id", "embedding", (F.col("first") + F.pmod(F.xxhash64("vec_id"), "cuts")).alias("subtree"))
             .groupBy("subtree").applyInPandas(
                 paged, "centre binary, radius double, ids binary, points binary, parents binary, subtree long")
             .checkpoint())

    def bounded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, points, _ = shared.value
        for batch in batches:
            if len(batch):
                scores = matrix(batch.embedding) @ points.T
                scores[batch.vec_id.to_numpy()[:, None] == known] = -np.inf
                enough = len(known) >= k
                yield batch.assign(floor=-np.partition(-scores, k - 1, axis=1)[:, k - 1] if enough else -np.inf)

    asked = vectors.where(is_query).mapInPandas(bounded, "vec_id long, embedding array<double>, floor double")
    blocks = max(1, -(-vectors.where(is_query).count() // TOGETHER))
    meeting = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
               .withColumn("subtree", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(subtrees - 1).cast("long")))))
    visited = pages.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def descend(key: tuple, nodes: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(nodes) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        held = list(nodes[["centre", "radius", "ids", "points", "parents"]].itertuples(index=False, name=None))
        return search(held, queries.vec_id.to_numpy(), matrix(queries.embedding), queries.floor.to_numpy(), k)

    cell = ["subtree", "block"]
    found = visited.groupBy(*cell).cogroup(meeting.groupBy(*cell)).applyInPandas(descend, result)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
