"""Suggest directory words for searches that found nothing.

Two texts that differ by at most two single-character edits become equal once
up to two characters are left out of each. So terms and words meet in a join
on what is left of them, and only those that meet are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingmap.functions.text import SPACE, strip_space
from filingmap.operators.search import pattern_matches, pattern_table
from filingmap.session import materialize

MOST_EDITS = 2


def _without_one(text: Column) -> Column:
    """Every text that leaving out one character gives."""
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), lambda at: F.concat(
        F.left(text, at - 1), F.substring(text, at + 1, F.length(text))))).otherwise(F.array().cast("array<string>"))


def remainders(text: Column) -> Column:
    """The text and all that is left of it without one or two characters."""
    once = F.array_distinct(_without_one(text))
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, _without_one))))


def keyword_suggestions(searches: DataFrame, directory: DataFrame) -> DataFrame:
    """(term, word, distance, companies) for each search term without a match and each word close to it.

    ``searches`` holds a ``keyword`` as typed. A term is its upper case without
    outer white space; a word is a part of a company's name between white
    space. At most two characters are inserted, left out or replaced to turn
    one into the other. ``companies`` counts those with the word in a name.
    """
    patterns = pattern_table(searches)
    unmatched = pattern_matches(patterns, directory).where("matches = 0")
    terms = unmatched.select(strip_space("upper_kw").alias("term")).where("term != ''").distinct()
    words = (directory.select("cik", F.explode(F.split("name", f"{SPACE}+")).alias("word")).where("word != ''")
             .groupBy("word").agg(F.countDistinct("cik").alias("companies")))
    terms, words = materialize(terms, "unmatched-terms"), materialize(words, "directory-words")
    # Texts whose lengths differ too much can't be close, however long they are. One row a length.
    near = F.explode(F.sequence(F.col("length") - MOST_EDITS, F.col("length") + MOST_EDITS)).alias("length")
    for_terms = words.select(F.length("word").alias("length")).distinct().select(near).distinct()
    for_words = terms.select(F.length("term").alias("length")).distinct().select(near).distinct()
    terms = terms.withColumn("length", F.length("term")).join(for_terms, "length", "left_semi")
    words = words.withColumn("length", F.length("word")).join(for_words, "length", "left_semi")
    # What is left of the terms is hundreds of times their size, so it is merged and never sent whole.
    met = (terms.select("term", F.explode(remainders(F.col("term"))).alias("rest")).hint("merge")
           .join(words.select("word", "companies", F.explode(remainders(F.col("word"))).alias("rest")), "rest")
           .select("term", "word", "companies").distinct())
    return (met.withColumn("distance", F.levenshtein("term", "word")).where(F.col("distance") <= MOST_EDITS)
            .select("term", "word", "distance", "companies"))
