"""Remove lines that repeat across documents, also when they differ slightly.

Only DataFrame functions are used, so the whole job runs inside Spark's JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingmap.llm.linking import linked_components, outlined_pairs, shared_buckets
from filingmap.operators.joins import broadcast_if_small
from filingmap.session import materialize

# Least hashes of a line's shingles that go into its signature. A band is two neighbours in their
# order; lines with a shingle similarity of 0.8 share one of the seven bands in 99.2% of cases.
SIGNATURE = 8
# Characters in a shingle, for signatures and for the exact comparison.
SIGNATURE_WIDTH, WIDTH = 12, 8
# Words and characters from which a line is signed by its words, and up to which by every character.
FEW_WORDS, SHORT = (6, 10), (40, 60)
# Shorter lines are compared for equality only.
SHORTEST = 20
# Short lines without this, such as brackets, bullets, numbers and single words, are always kept: a letter,
# and two words or, in scripts without spaces, characters enough for two.
SAYS_SOMETHING = (r"(?s)^(?=.*\p{L}).*(?:[\p{L}\p{M}\p{N}][^\p{L}\p{M}\p{N}]*[\s,;:/=(][^\p{L}\p{M}\p{N}]*[\p{L}\p{N}]"
                  r"|[\p{IsHan}\p{IsHiragana}]{3}|[\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{8})")


def _hashed_runs(line: Column, pattern: str) -> Column:
    """Distinct hashes of what the first group of a pattern matches."""
    return F.array_distinct(F.transform(F.regexp_extract_all(line, F.lit(pattern), F.lit(1)),
                                        lambda gram: F.xxhash64(gram)))


def _neighbours(hashes: Column) -> Column:
    """Band keys from the least hashes. Use it within a lambda, which computes the hashes once."""
    return F.transform(F.array(F.slice(F.sort_array(hashes), 1, SIGNATURE)), lambda found: F.zip_with(
        F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(1))), F.slice(found, 2, SIGNATURE),
        lambda one, next_one: F.xxhash64(one, next_one)))


def band_keys(line: Column) -> Column:
    """Keys of which two similar lines share one, from their character shingles.

    In most lines, shingles start wherever the character before is no Latin
    letter or digit: at each word, and at every character of scripts without
    spaces. Short lines and those of few words have too few of these, or lose
    too many by one change, and take the shingles at every character. Lines in
    between get both kinds of keys, so similar lines always have one in common.
    """
    starts = rf"(?s)(?<![a-z0-9à-ÿ])(?=(.{{1,{SIGNATURE_WIDTH}}}))"
    every = rf"(?s)(?=(.{{{WIDTH}}}))"
    none = F.array().cast("array<array<bigint>>")

    def keys(found: Column) -> Column:
        by_word = (F.size(found) >= FEW_WORDS[0]) & (F.length(line) >= SHORT[0])
        by_character = (F.size(found) <= FEW_WORDS[1]) | (F.length(line) < SHORT[1])
        return F.flatten(F.concat(F.when(by_word, _neighbours(found)).otherwise(none),
                                  F.when(by_character, _neighbours(_hashed_runs(line, every))).otherwise(none)))

    return F.flatten(F.transform(F.array(_hashed_runs(line, starts)), keys))


def repeated_lines(documents: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Lines to drop: ``doc_id, version, dropped``, with line numbers from 0, for each document that has any.

    Of all lines whose sets of character shingles are linked by ``similarity``
    or more, the first stays: the one with the smallest doc_id and line number.
    ``version`` is a hash of the text that tells apart rows with one doc_id.
    Case and outer spaces don't count. Equal lines are one line to the search.
    Lines of fewer than 20 characters must be equal, and those that are no more
    than a bracket, bullet, number or single word always stay.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
    lines = (texts.select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("number", "line"))
             .withColumn("line", F.lower(F.trim("line")))
             .where((F.length("line") >= SHORTEST) | F.col("line").rlike(SAYS_SOMETHING))
             .withColumn("id", F.xxhash64("line")))
    bands = F.when(F.length("line") >= SHORTEST, band_keys(F.col("line")))
    signed = materialize(lines.select("doc_id", "version", "number", "id", bands.alias("bands")), "signed")
    candidates = shared_buckets(signed.select("id", F.explode("bands").alias("key")))
    wanted = broadcast_if_small(candidates.select("id").distinct().checkpoint())
    runs = rf"(?s)(?=(.{{{WIDTH}}}))"
    compared = materialize(lines.select("id", "line").join(wanted, "id", "left_semi").dropDuplicates(["id"])
                           .withColumn("size", F.size(_hashed_runs(F.col("line"), runs))), "compared")
    sizes = broadcast_if_small(compared.select("id", "size"))

    def elements(ids: DataFrame) -> DataFrame:
        sets = compared.join(ids, "id", "left_semi").select("id", _hashed_runs(F.col("line"), runs).alias("found"))
        return sets.select("id", F.explode("found").alias("element"))

    def verify(pairs: DataFrame) -> DataFrame:
        # Sets whose sizes differ too much can't be similar; only the others need their lines.
        near = (pairs.join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b")
                .where(F.least("size_a", "size_b") >= similarity * F.greatest("size_a", "size_b")))
        # An exploded struct keeps the optimizer from computing the sets again for each use.
        sets = F.struct(_hashed_runs(F.col("one"), runs).alias("x"), _hashed_runs(F.col("two"), runs).alias("y"))
        both = F.size(F.array_intersect("sets.x", "sets.y"))
        return (near.join(compared.select(F.col("id").alias("a"), F.col("line").alias("one")), "a")
                .join(compared.select(F.col("id").alias("b"), F.col("line").alias("two")), "b")
                .select("a", "b", "size_a", "size_b", F.explode(F.array(sets)).alias("sets"))
                .where(both * (1 + similarity) >= similarity * (F.col("size_a") + F.col("size_b"))))

    def narrow(crowd: DataFrame, drawn: DataFrame | None = None) -> DataFrame:
        return outlined_pairs(crowd, elements, similarity, drawn)

    components = linked_components(candidates, verify, narrow, narrow)
    placed = signed.drop("bands")
    if components is not None:
        placed = (placed.join(broadcast_if_small(components.withColumnRenamed("node", "id")), "id", "left")
                  .withColumn("id", F.coalesce("component", "id")).drop("component"))
    placed = materialize(placed, "placed")
    place = F.struct("doc_id", "version", "number")
    # Numbers alone find the lines that repeat; only those need their first place.
    repeated = placed.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")
    placed = placed.join(repeated, "id")
    first = placed.groupBy("id").agg(F.min(place).alias("first"))
    return (placed.join(first, "id").where(~place.eqNullSafe(F.col("first")))
            .groupBy("doc_id", "version").agg(F.collect_set("number").alias("dropped")))


def drop_repeated_lines(documents: DataFrame, similarity: float = 0.75) -> DataFrame:
    """The documents without lines that an earlier line repeats, exactly or nearly.

    Keeps every row and column; ``text`` loses lines, ``n_lines_dropped`` counts
    them. A text whose lines all occur earlier becomes empty; NULL and empty
    texts stay as they are. Rows repeated whole keep the same lines.
    """
    dropped = repeated_lines(documents, similarity).select(
        F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), F.col("dropped").alias("_dropped"))
    parts = F.split("text", "\n")
    numbers = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "_dropped")
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(numbers, lambda i: F.get(parts, i)), "\n"))
    joined = documents.join(dropped, F.col("doc_id").eqNullSafe(F.col("_doc"))
                            & (F.xxhash64("text") == F.col("_version")), "left")
    columns = [text.alias(c) if c == "text" else F.col(f"`{c}`") for c in documents.columns]
    return joined.select(*columns, F.coalesce(F.size("_dropped"), F.lit(0)).alias("n_lines_dropped"))
