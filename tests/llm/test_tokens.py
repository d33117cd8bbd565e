"""Packing and token counting against the tokenizers applied to whole texts."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from priceseries.llm import packing, token_counts


def test_pieces_put_together_are_the_ids_of_the_text(make_docs, odd_texts, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(make_docs(enumerate(odd_texts)), path).toPandas()
    assert pieces["sequence_id"].is_unique and (pieces["offset"] == 0).all()
    assert all(n & (n - 1) == 0 and n <= packing.MAX_LENGTH for n in pieces["length"])
    for k, text in enumerate(odd_texts):
        own = pieces[pieces["doc_id"] == k].sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], k
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert set(own["doc_tokens"]) == {len(ids)}


def test_words_have_the_ids_of_their_text_whatever_marks_follow(tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    long = "x" * 60
    texts = [f"{long} {long}, {long}. it's it's. It'S; 's 't, a.b. a..b.. 7. 7,7, é. ß! <|endoftext|>. ...", "a. a, a) (a) *a*. ..", "."]
    whole = Tokenizer.from_file(path)
    for _ in range(2):  # the second time from the cache
        found = [np.frombuffer(ids, "<u4").tolist() for ids in packing.word_encoder(path)(texts)]
        assert found == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_an_empty_table_gives_no_pieces(make_docs, tokenizer_dir):
    assert packing.pack_documents(make_docs([]), os.path.join(tokenizer_dir, "word_bpe_49k.json")).count() == 0


def test_length_buckets_hold_every_piece(make_docs, odd_texts, tokenizer_dir, tmp_path, spark):
    pieces = packing.pack_documents(make_docs(enumerate(odd_texts[:8])), os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    packing.write_length_buckets(pieces, str(tmp_path / "buckets"))
    read = spark.read.parquet(str(tmp_path / "buckets"))
    assert read.count() == pieces.count()
    assert read.where(F.octet_length("ids") != 4 * F.col("length")).count() == 0


def test_token_counts_equal_the_tokenizer_and_fill_the_cache_once(make_docs, odd_texts, tokenizer_dir, tmp_path, spark):
    import sentencepiece

    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = make_docs([*enumerate(odd_texts), (None, "no id"), (3, "one")])
    cache = str(tmp_path / "cache")

    def count():
        return sorted(map(tuple, token_counts.count_tokens(docs, path, cache).collect()), key=str)

    want = [(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in [*enumerate(odd_texts), (None, "no id"), (3, "one")]]
    assert count() == sorted(want, key=str)
    stored = spark.read.parquet(cache)
    rows = stored.count()
    assert stored.select("content").distinct().count() == rows
    assert count() == sorted(want, key=str)
    assert spark.read.parquet(cache).count() == rows


def test_counting_an_empty_table_leaves_the_cache_empty(make_docs, tokenizer_dir, tmp_path, spark):
    cache = str(tmp_path / "empty")
    assert token_counts.count_tokens(make_docs([]), os.path.join(tokenizer_dir, "piece_bpe_32k.model"), cache).count() == 0
    assert spark.read.parquet(cache).count() == 0


def test_counts_stored_by_two_writers_count_once(make_docs, tokenizer_dir, tmp_path, spark):
    cache, docs = str(tmp_path / "shared"), make_docs([(1, "one text"), (2, "one text"), (3, None)])
    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    once = sorted(token_counts.count_tokens(docs, model, cache).collect())
    spark.createDataFrame(spark.read.parquet(cache).collect(), token_counts.CACHE_SCHEMA).write.mode("append").parquet(cache)
    assert sorted(token_counts.count_tokens(docs, model, cache).collect()) == once and len(once) == 3
