"""Find all links between rows that share a bucket, without pairing whole buckets."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingmap.llm.components import connected_components
from filingmap.operators.joins import broadcast_if_small
from filingmap.session import materialize

# Members up to which the components left in a bucket are compared pair by pair; larger buckets are split first.
FEW = 16
# 64-bit words in the outline of a set.
OUTLINE = 16


def _in_order(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _pairs(keyed: DataFrame, *others: str) -> DataFrame:
    """``id, partner`` rows for members of one bucket in different components, with other columns of both."""
    partners = keyed.select("key", F.col("id").alias("partner"), F.col("component").alias("partner_component"),
                            *[F.col(c).alias(f"partner_{c}") for c in others])
    return (keyed.join(partners, "key").where("component < partner_component")
            .select("id", "partner", *others, *[f"partner_{c}" for c in others]))


def close_pairs(keyed: DataFrame, similarity: float) -> DataFrame:
    """``id, partner`` rows of prefix buckets, without those whose overlap from the key on can't suffice."""
    needed = similarity * (F.col("size") + F.col("partner_size"))
    enough = F.least("rest", "partner_rest") * (1 + similarity) >= needed - 1e-6
    return _pairs(keyed, "size", "rest").where(enough).select("id", "partner")


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The distinct ``key, id`` rows of all buckets with two ids or more, written once."""
    shared = (buckets.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
              .select("key").checkpoint())
    return materialize(buckets.join(broadcast_if_small(shared), "key").select("key", "id").distinct(), "buckets")


def prefix_buckets(elements: DataFrame, similarity: float) -> DataFrame:
    """``key, id, size, rest`` rows such that any two sets at least ``similarity`` alike share a key.

    ``elements`` holds a row ``id, element`` for each member of each set. With
    all elements ordered from rare to frequent, two such sets must meet within
    the first quarter or so of each, so frequent elements seldom become keys.
    ``rest`` counts the set's shared elements from the key on: at the first
    key that two sets share, neither can have more in common with the other.
    """
    seen = elements.groupBy("element").agg(F.count("*").alias("n")).where("n > 1")
    sizes = elements.groupBy("id").agg(F.count("*").alias("size"))
    # Elements of one set alone come first in the order; they need no rows, only to be counted.
    common = elements.join(seen, "element").join(sizes, "id")
    ranked = (common.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy("n", "element")))
              .withColumn("common", F.count("*").over(Window.partitionBy("id"))))
    within = F.col("rank") <= F.col("common") - F.ceil(F.col("size") * (similarity - 1e-9)) + 1
    return ranked.where(within).select(F.col("element").alias("key"), "id", "size",
                                      (F.col("common") - F.col("rank") + 1).alias("rest"))


def prefix_pairs(crowd: DataFrame, elements: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """``id, partner`` rows of a crowd's sets that meet in far smaller buckets, by their rarest elements."""
    placed = crowd.select("id", "component").distinct().checkpoint()
    keyed = materialize(prefix_buckets(elements(placed.select("id")), similarity).join(placed, "id"), "keyed")
    return close_pairs(keyed, similarity)


def outlines(elements: DataFrame) -> DataFrame:
    """``id, size, outline_0, ...``: each set's size and, for each remainder of its hashes, if an odd number has it.

    An element that only one of two sets has changes one bit at most, so the
    sets differ in at least as many elements as their outlines do in bits.
    """
    word = F.shiftright("element", 6).bitwiseAND(OUTLINE - 1)
    bit = F.expr("shiftleft(1L, cast(element & 63 as int))")
    return elements.groupBy("id").agg(F.count("*").alias("size"), *[
        F.bit_xor(F.when(word == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"outline_{i}") for i in range(OUTLINE)])


def outlined_pairs(crowd: DataFrame, elements: Callable[[DataFrame], DataFrame], similarity: float,
                   drawn: DataFrame | None = None) -> DataFrame:
    """``id, partner`` rows of a crowd's buckets, without those whose outlines differ too much.

    Suits families of related sets with few links: nearly all their pairs go
    within the join, so what is written doesn't grow with the square of a family.
    With ``drawn``, some of the crowd's rows, only pairs with one of these.
    """
    outlined = outlines(elements(crowd.select("id").distinct())).checkpoint()
    names = outlined.columns[1:]
    placed = crowd.join(outlined, "id")
    partners = (placed if drawn is None else drawn.join(outlined, "id")).select("key", F.col("id").alias("partner"), *[
        F.col(c).alias(f"partner_{c}") for c in ("component", *names)])
    differing = reduce(lambda x, y: x + y, [F.bit_count(F.col(c).bitwiseXOR(F.col(f"partner_{c}"))) for c in names[1:]])
    allowed = (1 - similarity) * (F.col("size") + F.col("partner_size")) + 1e-6
    return (placed.join(partners, "key")
            .where("component < partner_component" if drawn is None else "component != partner_component").where(differing * (1 + similarity) <= allowed)
            .select("id", "partner"))


def _one_each(pairs: DataFrame) -> DataFrame:
    """For each id in ``a, b`` rows, the one with its smallest partner."""
    both = pairs.select("a", "b").union(pairs.select("b", "a"))
    return both.groupBy("a").agg(F.min("b").alias("b")).select(*_in_order("a", "b")).distinct()


def _still_apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The ``a, b`` rows whose ends are in different components."""
    for end in ("a", "b"):
        pairs = (pairs.join(components.toDF(end, f"{end}_component"), end, "left")
                 .withColumn(f"{end}_component", F.coalesce(f"{end}_component", end)))
    return pairs.where("a_component != b_component").select("a", "b")


def linked_components(members: DataFrame, verify: Callable[[DataFrame], DataFrame],
                      narrow: Callable[[DataFrame], DataFrame],
                      narrow_some: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> DataFrame | None:
    """``node, component`` for all rows linked to a smaller one, or None if there is no link.

    ``members`` holds the ``key, id`` rows of shared buckets; ``verify`` gets distinct ``a, b`` pairs
    of ids and returns those that are truly linked; ``narrow`` gets the ``key,
    id, component`` rows of large buckets and returns the ``id, partner`` rows
    that can be linked; ``narrow_some`` also gets some of these rows and returns only pairs with them.

    First each bucket's members are compared with one of them, then those of
    large buckets with a few, unless both are in one component already. That
    grows with the number of members and leaves few components in a bucket full
    of copies or near copies. Then all pairs of different components are
    compared in buckets of a few members. In larger ones, only pairs that can't
    be linked are left out first, so no link is given up.
    """
    links = tested = components = None
    for step in ("one", "some", "rest"):
        placed = members.withColumn("component", F.col("id"))
        if components is not None:
            placed = (members.join(broadcast_if_small(components.withColumnRenamed("node", "id")), "id", "left")
                      .withColumn("component", F.coalesce("component", "id")))
        mixed = F.xxhash64("id", F.lit(step))
        ends = (placed.groupBy("key").agg(F.min(F.struct(mixed.alias("order"), "id", "component")).alias("one"),
                                          F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.count("*").alias("members"))
                .where("low < high").select("key", "one", "members"))
        if step == "one" or step == "some" and narrow_some is None:
            pairs = (placed.join(ends, "key").where("component != one.component")
                     .select("id", F.col("one.id").alias("partner")))
        else:
            apart = materialize(placed.join(ends.select("key", "members"), "key"), "apart")
            large = apart.where(F.col("members") > FEW)
            crowd = large.select("key", "id", "component")
            pairs = _pairs(apart.where(F.col("members") <= FEW).select("key", "id", "component"))
            if not crowd.isEmpty():
                few = large.where(F.pmod(mixed, "members") < FEW).select("key", "id", "component")
                pairs = pairs.union(narrow(crowd) if step == "rest" else narrow_some(crowd, few))
        pairs = pairs.select(*_in_order("id", "partner")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = materialize(pairs, "pairs")
        if pairs.isEmpty():
            continue
        before, left = float("inf"), pairs.count()
        while step != "one" and left < 0.75 * before:
            # In a family of near copies, one partner for each links most; only pairs still apart need a comparison.
            some = _one_each(pairs).checkpoint()
            if left <= FEW * some.count():
                break
            found = verify(some).select("a", "b").checkpoint()
            pairs = pairs.join(some, ["a", "b"], "left_anti")
            if not found.isEmpty():
                links = found if links is None else links.union(found)
                components = connected_components(links)
                pairs = _still_apart(pairs, components)
            pairs = materialize(pairs, "pairs")
            before, left = left, pairs.count()
        found = verify(pairs).select("a", "b").checkpoint()
        tested = pairs if tested is None else tested.union(pairs)
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            components = connected_components(links)
    return components
