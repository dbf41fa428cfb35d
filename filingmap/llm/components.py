"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Links that one task handles at a time.
LINKS_IN_A_PARTITION = 500_000

def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has a smaller one.

    ``links`` holds two long columns, the ends of undirected links; repeated
    links, self-links and NULLs are harmless. Returns ``node, component`` for
    all nodes but the smallest of each component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest it knows. The table
    never grows beyond the number of links, and the rounds needed grow with
    the logarithm of the longest path.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v")
    # Few links need few partitions; a single one needs no shuffle at all.
    edges = edges.coalesce(1 + edges.count() // LINKS_IN_A_PARTITION).distinct()
    before = None
    while True:
        both = edges.selectExpr("inline(array(struct(u, v), struct(v as u, u as v)))")
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = (both.join(lowest, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        edges = (large.join(lowest, "u").selectExpr("inline(array(struct(v as u, low as v), struct(u, low as v)))")
                 .where("u > v").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
