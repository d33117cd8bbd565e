"""From raw documents to training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents its
predecessor left and the data folder; all but the last return documents with the
columns they came with. ``run`` applies them to the ``documents`` table and
stores every step, so that a lost executor repeats one step at most.

Defined cases: of rows that repeat a document id and its text only one stays; of
other rows that repeat an id each is judged by its own text, and near copies stay
or go together; null texts fail the quality rules; an empty table passes through as
an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from priceseries.llm import mixing, packing, quality, repeated_text, simhash
from priceseries.llm.common import read_table, stored, word_count
from priceseries.llm.queries import vocabulary


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose ids are in ``kept`` (kept_id)."""
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def _with_text(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """Rows of a ``doc`` struct as documents with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    # Documents stay with their verdicts, so no text is shuffled to meet them.
    judged = quality.judge_quality(docs.withColumn("judged_text", F.col("text")), "judged_text")
    return judged.where("kept").select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, once."""
    found = simhash.near_duplicates(docs)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component"))).select(F.col("doc_id").alias("kept_id"))
    return _only(docs, kept).dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those left without a word go."""
    cut = repeated_text.remove_repeats(docs)
    text = F.col("kept").cast("string")
    # A cut may fall inside a character, whose rest goes too.
    whole = F.when(F.col("n_removed") > 0, F.replace(F.make_valid_utf8(text), F.lit("�"), F.lit(""))).otherwise(text)
    left = cut.withColumn("text", whole).where((F.col("n_removed") == 0) | (word_count(F.col("text")) > 0))
    return _with_text(left, docs.columns, F.col("text"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out until sources meet their target weights."""
    mixed = mixing.repeat_documents(mixing.mix_sources(docs, word_count(F.col("text"))))
    return _with_text(mixed.select(F.struct("*").alias("doc")), docs.columns, F.col("doc")["text"])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences whose lengths are powers of two."""
    # The workers have served other stages before and share an executor's memory with them.
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), cached_words=200_000)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
