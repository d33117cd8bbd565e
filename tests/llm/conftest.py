"""Shared inputs of the text operators' tests."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) pairs, with columns whose names operators use themselves."""

    def make(rows):
        full = [(i, t, "en", None if i is None else f"site{i % 3}", len(t or "")) for i, t in rows]
        docs = spark.createDataFrame(full, DOCUMENTS)
        return docs.selectExpr("*", "7 AS id", "'x' AS doc", "0 AS size", "1 AS bits", "2 AS node", "3 AS kept", "null AS hashes")

    return make


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Texts made up for the tests: missing, blank, repeated, very long and unusual ones."""
    long_text = " ".join(f"Word{k % 977} and {k}" for k in range(40_000))
    return [
        None, "", " \n\t ", "one", "One  two\nthree\x0bfour", "naïve café — 日本語 テスト 🙂🙂", "a▁b  c▁▁ d", "</s> <s> <unk> <|endoftext|>x",
        "tail\x1cfile\x85sep nbsp　wide", "é combined ́alone", "same text twice", "same text twice", long_text, "x" * 100_000,
    ]
