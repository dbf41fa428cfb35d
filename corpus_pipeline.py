"""Turn a table of raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage
before it kept. All but the last return rows with the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmap.llm import language, lines, mixing, near_duplicates, tokens
from filingmap.operators.joins import broadcast_if_small
from filingmap.session import materialize
from filingmap.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is in a language, also an unknown one; those without text or letters go."""
    predicted = language.predictor(spark, language.fit(docs))
    return docs.where(~predicted("text")["lang_pred"].eqNullSafe("und"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier line repeats, exactly or nearly; every document stays."""
    return (lines.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
            .select(*docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    found = near_duplicates.near_duplicates(docs)
    others = found.where("doc_id != component_id").select("doc_id").distinct().checkpoint()
    return docs.join(broadcast_if_small(others), "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that their sources reach their target weights."""
    copies = (mixing.mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_doc"))
              .agg(F.max("copies").alias("_copies")).checkpoint())
    return (docs.join(broadcast_if_small(copies), F.col("doc_id").eqNullSafe(F.col("_doc")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*docs.columns))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return tokens.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("known_language", known_language),
    ("without_repeated_lines", without_repeated_lines),
    ("one_of_each_group", one_of_each_group),
    ("mixed_sources", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
