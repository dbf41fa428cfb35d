"""Matching many typed keywords against the company directory without a cross join.

A keyword K matches a stored name when the name is LIKE '%' + upper(K) + '%'
('%' and '_' wildcards, everything else literal, case-sensitive). Pairing
every distinct pattern with every name would be a cross product, so the
directory is indexed by its character n-grams (lengths 1 to 3) instead:

* a keyword without wildcards of at most three characters is itself an
  indexed gram, so its matches are that gram's totals: no candidates at all;
* any other pattern picks one anchor gram from its literal text, the one
  that the fewest names contain (a 3-gram when the literal text allows, else
  its longest shorter piece);
* candidates are the names containing the anchor (an equi-join on the gram),
  verified exactly: a substring test for a keyword without wildcards,
  Spark's LIKE otherwise;
* a pattern with no literal character ('', '%', '__') matches exactly the
  names at least as long as its '_' count; those are answered from a
  cumulative histogram of name lengths, with no join to names at all.

Work grows with the candidates of each distinct pattern, not with
patterns x names, and identical keywords are matched once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingmap.operators.joins import broadcast_if_small
from filingmap.session import materialize

GRAM_MAX = 3


def _grams(text: F.Column, sizes: range) -> F.Column:
    """Array of the distinct substrings of the given sizes of ``text``."""
    def cut(n: int):
        return lambda i: F.substring(text, i, F.lit(n))

    pieces = [F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), cut(n)) for n in sizes]
    both = F.flatten(F.array(*[F.when(F.length(text) >= n, p).otherwise(F.array().cast("array<string>"))
                               for n, p in zip(sizes, pieces)]))
    return F.array_distinct(both)


def pattern_table(keywords: DataFrame, keyword_col: str = "keyword") -> DataFrame:
    """Distinct patterns of non-null keywords: (upper_kw, pattern, segments, underscores)."""
    upper = F.upper(F.col(keyword_col))
    return (keywords.where(F.col(keyword_col).isNotNull())
            .select(upper.alias("upper_kw")).distinct()
            .select("upper_kw",
                    F.concat(F.lit("%"), F.replace(F.col("upper_kw"), F.lit("\\"), F.lit("\\\\")),
                             F.lit("%")).alias("pattern"),
                    F.filter(F.split("upper_kw", "[%_]"), lambda s: F.length(s) > 0).alias("segments"),
                    (F.length("upper_kw") - F.length(F.regexp_replace("upper_kw", "_", "")))
                    .alias("underscores")))


def pattern_matches(patterns: DataFrame, directory: DataFrame) -> DataFrame:
    """Per pattern: matches (matching directory rows, repeats each) and companies (distinct cik).

    Input is ``pattern_table`` output; every pattern gets a row, 0 when nothing matches.

    Only the grams asked for and the anchors are sent to every executor. Tables
    that grow with the keywords are merged instead, so the driver never holds them.
    """
    patterns = materialize(patterns, "patterns")
    names = materialize(directory.groupBy("cik", "name").agg(F.count(F.lit(1)).alias("copies")), "directory-names")
    name_grams = names.select("cik", "name", "copies",
                              F.explode(_grams(F.col("name"), range(1, GRAM_MAX + 1))).alias("gram"))
    plain = ((F.size("segments") == 1) & ~F.col("upper_kw").contains("_")
             & ~F.col("upper_kw").contains("%"))
    # A plain keyword of at most GRAM_MAX characters is itself an indexed gram:
    # its matches are that gram's totals, with no candidate join at all.
    short = plain & (F.length(F.col("segments")[0]) <= GRAM_MAX)
    direct_grams = patterns.where(short).select("pattern", F.col("segments")[0].alias("gram"))
    literal = patterns.where((F.size("segments") > 0) & ~short)
    longest = F.array_max(F.transform("segments", lambda s: F.length(s)))
    # Candidate anchors: every 3-gram of the segments, or failing that the longest segment.
    options = literal.select(
        "pattern", plain.alias("plain"), F.col("segments")[0].alias("run"),
        F.explode(F.when(longest >= GRAM_MAX,
                         F.flatten(F.transform("segments", lambda s: _grams(s, range(GRAM_MAX, GRAM_MAX + 1)))))
                  .otherwise(F.filter("segments", lambda s: F.length(s) == longest))).alias("gram"))
    # One pass gives the figures of all grams that the keywords ask for; companies only where a keyword is the gram.
    wanted = materialize(direct_grams.select("gram", F.lit(True).alias("whole"))
                         .union(options.select("gram", F.lit(False))).groupBy("gram").agg(F.max("whole").alias("whole")),
                         "wanted-grams")
    gram_stats = materialize(
        name_grams.join(broadcast_if_small(wanted), "gram").groupBy("gram")
        .agg(F.count(F.lit(1)).alias("freq"), F.sum("copies").alias("rows"),
             F.countDistinct(F.when(F.col("whole"), F.col("cik"))).alias("ciks")), "gram-figures").hint("merge")
    direct = (direct_grams.join(gram_stats, "gram", "left")
              .select("pattern", F.col("rows").alias("matches"), F.col("ciks").alias("companies")))
    anchors = materialize(options.join(gram_stats, "gram", "left")
                          .groupBy("pattern", "plain", "run")
                          .agg(F.min_by("gram", F.struct(F.coalesce("freq", F.lit(0)), "gram")).alias("gram")), "anchors")
    # A keyword without wildcards is one literal run: a substring test
    # verifies it without building a regular expression per candidate.
    matches = F.when(F.col("plain"), F.col("name").contains(F.col("run"))).otherwise(
        F.like(F.col("name"), F.col("pattern")))
    verified = (name_grams.join(broadcast_if_small(anchors), "gram")
                .where(matches)
                .groupBy("pattern")
                .agg(F.sum("copies").alias("matches"), F.countDistinct("cik").alias("companies")))

    # Patterns without a literal character: names at least `underscores` long.
    wild = patterns.where(F.size("segments") == 0).select("pattern", "underscores")
    by_len = names.groupBy(F.length("name").alias("len")).agg(F.sum("copies").alias("rows"))
    cik_len = (names.groupBy("cik").agg(F.max(F.length("name")).alias("len"))
               .groupBy("len").agg(F.count(F.lit(1)).alias("ciks")))
    max_len = F.greatest(F.max("underscores"), F.lit(0))
    needed = wild.agg(max_len.alias("m")).select(F.explode(F.sequence(F.lit(0), F.col("m"))).alias("len"))
    # One row per length up to the longest '_' run asked for: bounded by keyword length.
    from_top = Window.partitionBy(F.lit(0)).orderBy(F.desc("len")).rowsBetween(
        Window.unboundedPreceding, 0)
    all_lens = needed.unionByName(by_len.select("len")).unionByName(cik_len.select("len")).distinct()
    cumulative = (all_lens.join(by_len.hint("merge"), "len", "left").join(cik_len.hint("merge"), "len", "left")
                  .select("len", F.sum(F.coalesce("rows", F.lit(0))).over(from_top).alias("matches"),
                          F.sum(F.coalesce("ciks", F.lit(0))).over(from_top).alias("companies")))
    wild_counts = (wild.join(cumulative.hint("merge"), wild["underscores"] == cumulative["len"], "left")
                   .select("pattern", "matches", "companies"))

    counted = verified.unionByName(direct).unionByName(wild_counts)
    return (patterns.select("upper_kw", "pattern").join(counted.hint("merge"), "pattern", "left")
            .select("upper_kw", "pattern",
                    F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
                    F.coalesce("companies", F.lit(0)).cast("long").alias("companies")))
