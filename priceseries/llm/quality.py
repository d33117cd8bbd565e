"""Quality rules combined by weak supervision.

Each rule looks at one measure of a text and votes good, bad or abstains.
Expectation-maximisation estimates how each rule votes on good and on bad
documents from the vote patterns of the whole corpus, without labels, and a
document is kept when its posterior probability of being good is high enough.
There are at most 3^rules vote patterns, so their counts are a small table at
any corpus size.

Defined cases: a null or empty text has no words and fails the base rules;
repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from priceseries.llm.common import find_words, stored

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Share of words (or lines) at which a rule votes bad, and up to which it votes good.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.10, 0.02),
    "shouting": ("n_upper", "n_words", 0.30, 0.10),
    "exclamation": ("n_exclaimed", "n_words", 0.30, 0.10),
    "stuttering": ("n_same_as_previous", "n_words", 0.20, 0.05),
    "repeated_passages": ("n_repeat_words", "n_words", 0.20, 0.01),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.60, 0.05),
    "long_words": ("word_chars", "n_words", 18.0, 12.0),
}
GOOD, ABSTAIN, BAD = 0, 1, 2

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_upper", "n_exclaimed", "n_same_as_previous", "n_lines",
)


def repeated_window_words(hashes: np.ndarray, width: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of ``width`` words found at least twice."""
    n = len(hashes) - width + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.uint64)
    for k in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.isin(windows, again)
    covered = np.zeros(len(hashes) + 1, np.int64)
    covered[:n] += starts
    covered[width:] -= starts
    return int((np.cumsum(covered[:-1]) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = find_words(text)
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    lines = [line for line in text.split("\n") if line and find_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(hashes),
        sum(len(w) > 1 for w in words if w.isupper()),
        text.count("! ") + text.count("!\n"),
        int((hashes[1:] == hashes[:-1]).sum()),
        len(lines),
    )


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def text_measures(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([measure(t) for t in batch], columns=list(MEASURES))


def vote(rule: str) -> Column:
    count, of, bad, good = RULES[rule]
    share = F.col(count) / F.greatest(F.col(of), F.lit(1))
    return F.when(share >= bad, BAD).when(share <= good, GOOD).otherwise(ABSTAIN)


def fit_label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Share of good documents and P(vote | class, voted) as an array [bad/good, rule, vote].

    ``votes`` holds one row per vote pattern. The start takes any bad vote as
    the sign of a bad document, and pseudo-counts settle rules that never vote.
    An abstention says nothing about the class, so its probability is 1.
    """
    prior = np.zeros((2, votes.shape[1], 3))
    prior[0, :, [GOOD, BAD]], prior[1, :, [GOOD, BAD]] = 1.0, [[2.0], [0.02]]
    one_hot = votes[:, :, None] == np.arange(3)
    good = np.where((votes == BAD).any(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        by_class = np.stack([counts * (1 - good), counts * good])
        likely = np.einsum("cp,prv->crv", by_class, one_hot) + prior
        likely[:, :, ABSTAIN] = 0
        likely /= likely.sum(axis=2, keepdims=True)
        likely[:, :, ABSTAIN] = 1
        share = (by_class[1].sum() + 9) / (counts.sum() + 10)
        log = np.einsum("prv,crv->cp", one_hot, np.log(likely))
        new = 1 / (1 + np.exp(np.clip(log[0] - log[1] + np.log((1 - share) / share), -500, 500)))
        if len(new) and np.abs(new - good).max() < 1e-9:
            break
        good = new
    return float(share), likely


def judge_quality(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per document: ``doc`` (the input columns but the text, as a
    struct), the text measures, ``base_failed``, ``quality`` (posterior
    probability of a good document) and ``kept``."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    measured = docs.select(F.struct(*others).alias("doc"), text_measures(F.col(text)).alias("m")).select("doc", "m.*")
    measured = stored(measured, "text-measures")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    )
    votes = [vote(rule).alias(rule) for rule in RULES]
    patterns = measured.where(~base_failed).select(*votes).groupBy(*RULES).count().collect()
    share, likely = fit_label_model(
        np.array([p[:-1] for p in patterns], int).reshape(-1, len(RULES)), np.array([p[-1] for p in patterns], float)
    )
    evidence = np.log(likely[1] / likely[0])
    logit = F.lit(float(np.log(share / (1 - share))))
    for rule, weights in zip(RULES, evidence.tolist()):
        logit = logit + F.element_at(F.array(*map(F.lit, weights)), vote(rule) + 1)
    return (
        measured.withColumn("base_failed", base_failed)
        .withColumn("quality", 1 / (1 + F.exp(-logit)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    )
