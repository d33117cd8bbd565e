"""The corpus pipeline from documents to sequences."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_what_they_should(spark, make_docs, odd_texts, tokenizer_dir, tmp_path):
    choose = random.Random(2)
    words = ["".join(choose.choices("abcdefgh", k=5)) for _ in range(3000)]
    good = {k: " ".join(choose.choices(words, k=200)) for k in range(100, 160)}
    rows = [*enumerate(odd_texts), *good.items(), (200, good[100]), (201, good[101] + " end"), (202, "again " * 300), (None, None)]
    make_docs(rows).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns = docs.columns
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns
        kept[name] = {r[0] for r in docs.select("doc_id").collect()}
    assert set(good) <= kept["quality rules"] and 202 not in kept["quality rules"]
    assert set(good) <= kept["near-duplicate removal"] and not {200, 201} & kept["near-duplicate removal"]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert pieces.count() > 0
    assert pieces.where(F.col("length").bitwiseAND(F.col("length") - 1) != 0).count() == 0


def test_pipeline_of_an_empty_table(spark, make_docs, tokenizer_dir, tmp_path):
    make_docs([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_a_table_loaded_twice_keeps_every_document_once(spark, make_docs):
    choose = random.Random(3)
    texts = [" ".join(str(choose.randrange(10**6)) for _ in range(50)) for _ in range(21)]
    rows = [*enumerate(texts[:20]), (None, None)]
    docs = make_docs([*rows, *rows, (5, texts[20])])
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted([*rows, (5, texts[20])], key=str)
