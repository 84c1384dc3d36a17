"""Encoding and decoding of whole texts with a byte-level vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm import byte_pairs
from roomsense.llm.tables import vocabulary_file
from roomsense.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Each document's ids as little-endian unsigned 32-bit integers, and the
    text that they decode to. Null text counts as empty and has no ids."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = byte_pairs.tokenizer(vocabulary)
        for batch in batches:
            ids = [tokenizer.encode(text or "") for text in batch["text"]]
            texts = [tokenizer.decode(np.frombuffer(x, "<u4").tolist()) for x in ids]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids, "decoded": texts})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, ids binary, decoded string")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    decoded from them."""
    coded = encode(read_table(spark, data_dir, "documents"), vocabulary_file(VOCABULARY))
    return coded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
