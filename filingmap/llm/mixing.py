"""Mix sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
# Documents that one window partition ranks; larger sources are cut into more ranges.
RANKED_TOGETHER = 4_000


def source_targets(sized: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Words that each source gives to the mix, from ``key, source, size`` rows.

    Sources in code-point order (NULL last) weigh 1, 2, 3, repeating, and share
    the total size by weight; no source gives more than ``max_copies`` times its
    own size, and the excess is shared again by weight. With sources ordered by
    how soon they reach their limit, the shares of the rest follow from running
    sums, so no repetition is needed. One row a source.
    """
    sources = sized.groupBy("key", "source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sources.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    limit = F.col("source_size") * max_copies
    upto = Window.orderBy(limit / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(upto), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upto), F.lit(0))))
    # The level rises while sources are held at their limit and falls after that.
    return (weighed.withColumn("level", level)
            .select("key", "source_size", "docs",
                    F.least(limit.cast("double"),
                            F.max("level").over(everything) * F.col("weight")).alias("target")))


def _uniform(*columns: Column) -> Column:
    """A repeatable number strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + F.lit(0.5)) / F.lit(float(2**52))


def mix_sources(documents: DataFrame, max_copies: int = MAX_COPIES, seed: int = 17) -> DataFrame:
    """Copies of each document in the mix.

    Returns ``doc_id, source, size, source_size, target, copies``, one row per
    input row. Every document first gets the whole copies its source is certain
    to need. For the remaining share p, documents are ranked by the odds of a
    random number over the odds of p, and the lowest are taken until the
    source's words are reached to within half a document. Documents without
    words get no extra copy. NULL texts have size 0, the NULL source is a
    source like others, rows that are repeated whole count each.

    A source is ranked in ranges of about ``RANKED_TOGETHER`` documents whose
    running totals are joined, so a large source spreads over many tasks.
    """
    sized = documents.select(
        "doc_id", "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    part = F.col("share") - F.col("whole")
    u = F.col("u")
    ranked = (sized.join(source_targets(sized, max_copies), "key")
              .withColumn("share", share).withColumn("whole", F.floor("share"))
              .withColumn("u", _uniform("doc_id", F.lit(seed)))
              .withColumn("rank_key", F.when(part > 0, (u / (1 - u)) / (part / (1 - part))))
              .withColumn("range", F.floor(u * F.ceil(F.col("docs") / RANKED_TOGETHER))))
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranked.groupBy("key", "range").agg(F.sum("size").alias("words"))
              .select("key", "range", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("earlier")))
    within = Window.partitionBy("key", "range").orderBy("rank_key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    middle = F.col("earlier") + F.col("upto") - F.col("size") / 2
    extra = (F.col("size") > 0) & (middle < part * F.col("source_size"))
    return (ranked.join(ranges, ["key", "range"]).withColumn("upto", F.sum("size").over(within))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("whole") + F.when(extra, 1).otherwise(0)).cast("long").alias("copies")))
