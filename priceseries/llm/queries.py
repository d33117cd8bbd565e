"""The corpus operators applied to the tables of a data folder.

Each function takes the session and a folder holding Parquet datasets
(``documents``, ``labels``, ``pages``, ``embeddings``) and returns the result
for every row of its table. Vocabulary files are found in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceseries.llm import html_text, licenses, mixing, nearest, packing, quality, repeated_text, sharding, simhash, token_counts, toxicity
from priceseries.llm.common import read_table, stored, word_count
from priceseries.session import fresh_dir

TOXIC_SCORE = 0.7
TOKEN_LIMIT = 4096
SHARDS = 16


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into training sequences of at most 4096 tokens."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = toxicity.train_toxicity_model(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def document_token_counts(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """Tokens of every document, with a cache of counts (a new one by default)."""
    docs = read_table(spark, data_dir, "documents")
    cache = cache or fresh_dir(spark, "token-counts")
    counts = token_counts.count_tokens(docs, vocabulary("piece_bpe_32k.model"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it is worth keeping."""
    judged = quality.judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = mixing.mix_sources(docs, F.col("words"))
    taken = F.col("whole") * F.col("size") + F.col("part")
    return mixed.select("doc.doc_id", "size", "source_size", "target", taken.alias("taken"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", html_text.extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the component it is linked to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint = F.lpad(F.lower(F.hex("bits")), 16, "0")
    return found.select("doc_id", fingerprint.alias("fingerprint"), F.col("component").alias("component_id"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of earlier documents."""
    cut = repeated_text.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document in a reproducible shuffle."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    sharded = sharding.shard_rows(stored(docs, "document-sizes"), ["doc_id", "text_crc32", "size"], SHARDS)
    return sharded.select("doc.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
