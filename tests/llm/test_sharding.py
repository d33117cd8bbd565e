"""The shuffle into shards: a permutation that works both ways."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from priceseries.llm import sharding


@pytest.mark.parametrize("rows", [1, 2, 3, 7, 100, 4097])
def test_places_are_a_permutation_with_an_inverse(spark, rows):
    shuffle = sharding.Permutation(rows, seed=5)
    placed = spark.range(rows).select("id", shuffle.place_of(F.col("id")).alias("place"))
    got = placed.select("id", "place", shuffle.number_at(F.col("place")).alias("back")).collect()
    assert sorted(r["place"] for r in got) == list(range(rows))
    assert all(r["back"] == r["id"] for r in got)
    assert rows < 100 or sum(r["place"] == r["id"] for r in got) < 10


def test_shards_are_even_and_slots_gapless(make_docs, odd_texts):
    docs = make_docs([*enumerate(odd_texts), (3, "again"), (3, "again"), (None, "x"), (None, None)] + [(1000, "copy")] * 40)
    sharded = sharding.shard_rows(docs, ["doc_id", "text"], 5).cache()
    slots = {r["shard"]: sorted(r["slots"]) for r in sharded.groupBy("shard").agg(F.collect_list("slot").alias("slots")).collect()}
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == docs.count() and max(sizes) - min(sizes) <= 1
    assert all(s == list(range(len(s))) for s in slots.values())
    assert sharded.select("doc.*").exceptAll(docs).count() == 0
    ids = [r["doc_id"] for r in sharded.orderBy("number").select("doc.doc_id").collect()]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))


def test_the_layout_of_the_input_changes_nothing(make_docs):
    docs = make_docs([(i, f"text {i}") for i in range(200)])
    one, other = (
        {(r["doc"]["doc_id"], r["shard"], r["slot"]) for r in sharding.shard_rows(d, ["doc_id"], 7, seed=1).collect()}
        for d in (docs.coalesce(1), docs.repartition(13, "text"))
    )
    assert one == other
    reseeded = sharding.shard_rows(docs, ["doc_id"], 7, seed=2).collect()
    assert {(r["doc"]["doc_id"], r["shard"], r["slot"]) for r in reseeded} != one


def test_written_shards_hold_every_row_once(spark, make_docs, tmp_path):
    docs = make_docs([(i, f"text {i % 9}") for i in range(50)]).drop("hashes")
    sharding.write_shards(sharding.shard_rows(docs, ["doc_id"], 4), f"{tmp_path}/shards")
    read = spark.read.parquet(f"{tmp_path}/shards")
    assert read.select("shard", "slot").distinct().count() == 50
    assert read.select(docs.columns).exceptAll(docs).count() == 0


def test_sharding_an_empty_table(make_docs):
    assert sharding.shard_rows(make_docs([]), ["doc_id"], 4).count() == 0
