"""Quality rules, toxicity and licences."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from priceseries.llm import licenses, quality, toxicity


def plain_measures(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) by their definitions."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = {}
    for k in range(len(words) - 7):
        windows.setdefault(tuple(words[k : k + 8]), []).append(k)
    covered = {k + d for starts in windows.values() if len(starts) > 1 for k in starts for d in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_their_definitions(make_docs, odd_texts):
    texts = [*odd_texts, "a b c d e f g h i " * 5, "line\nline\n\n  \nline x\nline", "# $5 * & <b>|100%|</b> ok"]
    judged = quality.judge_quality(make_docs(enumerate(texts)).select("doc_id", "text", "kept", "size"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = {r["doc_id"]: r for r in judged.select("doc.doc_id", *names, "base_failed", judged["kept"]).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        want = plain_measures(text)
        assert tuple(rows[k][n] for n in names) == want
        assert rows[k]["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (rows[k]["base_failed"] and rows[k]["kept"])


def test_quality_of_an_empty_table(make_docs):
    assert quality.judge_quality(make_docs([]).select("doc_id", "text")).count() == 0


def test_verdicts_agree_with_labels_they_never_saw(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").where("quality IS NOT NULL")
    judged = quality.judge_quality(docs).select("doc.doc_id", "kept").join(labels, "doc_id")
    good = judged.where("quality = 1").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    bad = judged.where("quality = 0").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert good > 0.95
    assert bad < 0.5


def test_label_model_finds_the_reliable_voters():
    rng = np.random.default_rng(3)
    truth = rng.random(5000) < 0.3
    right = np.array([0.95, 0.9, 0.85, 0.8])
    votes = np.where(rng.random((5000, 4)) < right, np.where(truth, 1, -1)[:, None], np.where(truth, -1, 1)[:, None])
    votes = np.hstack([votes, votes[:, 3:], votes[:, 3:]]).astype(float)  # two voters repeat the weakest one
    posterior = toxicity.posterior_labels(votes)
    assert ((posterior > 0.5) == truth).mean() > 0.94


def test_toxicity_on_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("toxic IS NOT NULL")
    held_out = F.xxhash64("doc_id") % 3 == 0
    model = toxicity.train_toxicity_model(docs, labels.where(~held_out))
    scored = docs.join(labels.where(held_out), "doc_id").select("toxic", (model.score(F.col("text")) >= 0.7).alias("found"))
    counts = {(r["toxic"], r["found"]): r["count"] for r in scored.groupBy("toxic", "found").count().collect()}
    hits, missed, wrong = counts.get((1, True), 0), counts.get((1, False), 0), counts.get((0, True), 0)
    assert hits / (hits + missed) > 0.8  # some texts labelled toxic hold no toxic word
    assert hits / (hits + wrong) > 0.9


def test_toxic_terms_come_from_the_labels(make_docs, spark):
    # Made-up texts whose insults are in no word list.
    choose = np.random.default_rng(4)
    words = ["".join(w) for w in choose.choice(list("acdeghnprst"), (3000, 7))]
    texts = [" ".join([*choose.choice(words, 20), *(("you", "zorgle", "blimfark") if k % 4 == 0 else ("you", "too"))]) for k in range(150)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(150)], "doc_id long, toxic int")
    docs = make_docs(enumerate(texts))
    terms = toxicity.mine_terms(docs.join(labels, "doc_id").select("text", "toxic"))
    assert {t[:4] for t in terms} == {"zorg", "blim"}


def test_toxicity_without_labels_and_with_odd_texts(make_docs, odd_texts, spark):
    docs = make_docs([*enumerate(odd_texts), (90, "You pathetic worthless idiot"), (None, None)])
    model = toxicity.train_toxicity_model(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", model.score(F.col("text")).alias("s")).collect()}
    assert len(scores) == len(odd_texts) + 2
    assert all(0 <= s <= 1 for s in scores.values())
    assert scores[90] > 0.7 > 0.3 > scores[0]
    assert make_docs([]).select(model.score(F.col("text"))).count() == 0


def test_licences_are_found_in_their_variants(make_docs, odd_texts):
    texts = {
        0: "Some prose.\nreleased under the MIT license\nmore", 1: "Licensed under the Apache License, Version 2.0 (the \"License\");",
        2: "All rights reserved.", 3: "We talked about the license of the pub.", 4: "Licensed under CC BY-SA 4.0.\nReleased under the MIT License.",
    }
    rows = [*texts.items(), *((10 + k, t) for k, t in enumerate(odd_texts)), (0, texts[0]), (None, None)]
    found = licenses.find_licenses(make_docs(rows)).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: (r["license"], r["licenses"]) for r in found}
    assert by_id[0] == ("MIT", ["MIT"])
    assert by_id[1][0] == "Apache-2.0"
    assert by_id[2][0] == "LicenseRef-Proprietary"
    assert by_id[3] == (None, [])
    assert by_id[4] == ("CC-BY-SA-4.0", ["CC-BY-SA-4.0", "MIT"])
    assert all(by_id[10 + k][0] is None for k in range(len(odd_texts)))
    assert licenses.find_licenses(make_docs([])).count() == 0


def test_licences_are_found_in_running_text_and_as_full_texts(make_docs):
    full = {name: texts[-1] for name, texts in licenses.known_templates().items() if len(texts[-1]) > 1000}
    assert {"MIT", "BSD-3-Clause", "GPL-3.0", "Apache-2.0"} <= set(full)
    rows = [(k, f"Some words before.\n{text}\nAnd after.") for k, text in enumerate(full.values())]
    # Made-up holders and prose.
    rows += [
        (100, "The tool is small. It is released under the\nMIT License. Have fun with it."),
        (101, full["MIT"].replace("Copyright (c)", "Copyright (c) 2020 A. Holder.") * 2),
        (102, "Under these rights we talked about the license of the public house and the software."),
    ]
    found = {r["doc_id"]: r["licenses"] for r in licenses.find_licenses(make_docs(rows)).collect()}
    assert found == {**{k: [name] for k, name in enumerate(full)}, 100: ["MIT"], 101: ["MIT"], 102: []}
