"""Token counts through a cache keyed by content and tokenizer digests.

A count depends only on the normalised text and the tokenizer file, so both
digests together name a stored count. Texts are first reduced to digests and
joined to the cache; of each digest that is missing one text is encoded, and its
count is appended for later runs.

Defined cases: a null text counts as an empty one; repeated rows share a count;
an empty table gives an empty result and leaves the cache as it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"


def tokenizer_digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def content_digest(text: Column) -> Column:
    """Digest of the text as the tokenizer sees it: the piece tokenizer writes
    spaces as U+2581, so a text that holds that sign has the same tokens."""
    return F.unhex(F.sha2(F.replace(F.coalesce(text, F.lit("")), F.lit("▁"), F.lit(" ")), 256))


@lru_cache(maxsize=2)
def _processor(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def _encoded_lengths(path: str) -> Column:
    @F.pandas_udf("long")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = _processor(path)
        for texts in batches:
            yield pd.Series([len(processor.encode(t or "")) for t in texts], dtype="int64")

    return lengths


def count_tokens(docs: DataFrame, model: str, cache: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` and ``n_tokens``.

    ``cache`` is a folder of stored counts, made on first use and appended to.
    """
    spark = docs.sparkSession
    version = tokenizer_digest(model)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def known() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache)
        return rows.where(F.col("tokenizer") == version).select("content", "n_tokens")

    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), content_digest(F.col(text)).alias("content"))
    missing = (
        texts.groupBy("content").agg(F.min("id").alias("id")).join(known(), "content", "left_anti")
    )
    # The id spreads the copies of one text over the tasks of this join.
    chosen = texts.join(missing, (texts["content"] == missing["content"]) & texts["id"].eqNullSafe(missing["id"]), "left_semi")
    counted = chosen.select("content", _encoded_lengths(model)("text").alias("n_tokens"))
    counted.groupBy("content").agg(F.first("n_tokens").alias("n_tokens")).select(
        F.lit(version).alias("tokenizer"), "content", "n_tokens"
    ).write.mode("append").parquet(cache)

    sized = docs.select(
        F.col(id).alias("id"),
        content_digest(F.col(text)).alias("content"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
    )
    # Two writers may have stored the same counts.
    return sized.join(known().dropDuplicates(["content"]), "content").select(F.col("id").alias(id), "n_bytes", "n_tokens")
