"""Encode documents into token ids, and decode them, with a tokenizer file."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmap.llm.bpe import PrefixBpe

# Tokens a worker holds before it hands them on, so that memory doesn't grow with the texts in a batch.
PORTION = 500_000


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row: the token ids of its whole text and their text.

    NULL texts count as empty. The file is read on Spark's driver and its
    content, a few megabytes, is sent to the executors.
    """
    return _with_encoder(documents, tokenizer_file, lambda ids, decoded: (np.array(ids, np.int32), decoded),
                         "ids array<int>, decoded string")


def digest_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row.

    The digests are over the ids as little-endian 32-bit integers and over the
    decoded text in UTF-8, so two encodings can be compared without keeping them.
    """
    def digest(ids: list[int], decoded: str) -> tuple:
        return (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                hashlib.sha256(decoded.encode("utf-8", "surrogatepass")).hexdigest())

    return _with_encoder(documents, tokenizer_file, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _with_encoder(documents: DataFrame, tokenizer_file: str, result, schema: str) -> DataFrame:
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    names = [column.split()[0] for column in schema.split(", ")]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = PrefixBpe(definition.value)  # made for each task, so that an idle worker holds none of its memory
        for batch in batches:
            rows, start, held = [], 0, 0
            for end, text in enumerate(batch.text, 1):
                ids = encoder.encode(text)
                rows.append(result(ids, encoder.decode(ids)))
                held += len(ids)
                if held >= PORTION or end == len(batch):
                    documents_here = batch[["doc_id"]].iloc[start:end].reset_index(drop=True)
                    yield pd.concat([documents_here, pd.DataFrame(rows, columns=names)], axis=1)
                    rows, start, held = [], end, 0

    return documents.select("doc_id", F.col("text")).mapInPandas(encode, f"doc_id long, {schema}")
