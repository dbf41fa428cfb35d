"""The operators of this subpackage applied to whole tables in a folder.

Each job takes ``(spark, tables_dir)`` and returns one row per document or
vector (or per match found), so that results can be compared and joined.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmap.llm import (alignment, centroids, embedding_duplicates, language, language_model, licenses, lines,
                           metric_tree, mixing, near_duplicates, passages, tokens, toxicity)
from filingmap.sources.tables import read_table


def _fold_of(parts: int) -> Column:
    """Fixed part of the documents that a row belongs to, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    model = language.fit(documents.where(_fold_of(3) != 1))
    return language.predict_languages(documents, model).select(
        "doc_id", (_fold_of(3) == 1).alias("held_out"), "lang_pred", "score")


def encode_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return tokens.digest_tokens(read_table(spark, tables_dir, "documents"), f"{folder}/word_bpe_49k.json")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of the sources by weight takes from every document."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source")


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of every document; the smallest id of a group is kept."""
    found = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def score_toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(_fold_of(5) != 0)
    lexicon = toxicity.learn(documents, labels)
    return toxicity.score_toxicity(documents, lexicon).select(
        "doc_id", (_fold_of(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that occur earlier in the corpus, exactly or nearly."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(documents)


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in the documents, one row per document and license."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def find_near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every vector by cosine; the smallest id of a group is kept."""
    found = embedding_duplicates.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    return metric_tree.largest_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that occur again."""
    found = passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def cluster_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every vector of 64 components among 40, with the cluster's centroid as a digest."""
    found = centroids.cluster_vectors(read_table(spark, tables_dir, "embeddings"), clusters=40, seed=2)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def align_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of one of pieces match in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment.align_documents(read_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json",
                                     f"{folder}/piece_bpe_32k.model")


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document's text is by a model of word pairs learned from four fifths of them."""
    found = language_model.score_texts(read_table(spark, tables_dir, "documents"), _fold_of(5) != 1)
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")
