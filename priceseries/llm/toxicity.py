"""Toxicity scores by weak supervision.

Terms that mark toxic texts are mined from a bounded sample of labelled rows and
dealt to many lexicon voters; pattern voters look at how terms gather in a text.
A generative model of the votes estimates each voter's accuracy and the
correlations between voters, and gives every training text a posterior label.
A linear classifier trained on those posteriors scores the corpus.

Defined cases: a null or empty text gets the score of a text without any sign;
labels that are null are not used; where labels tell no term, a general list of
insults decides; repeated rows get the same score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bounds of what is fitted; scoring has none.
TRAINING_ROWS = 12_000
MAX_TERMS = 400
LEXICONS = 12
STEM_LENGTHS = (4, 5, 6)
# Share of a text's distinct words below which a single term is there by chance.
CHANCE_SHARE = 0.008
# Natural logarithm of about a million terms tried.
CHANCE_STRENGTH = 14.0

# Common English insults, used only where labels tell no term.
GENERAL_INSULTS = """airhead arsehole asshole bastard bigot bitch blockhead bonehead bozo brainless brat buffoon clown coward
    creep cretin crook deadbeat dimwit dipshit disgusting dork douchebag dumb dumbass dunce dweeb fool freak fuck garbage
    halfwit hypocrite idiot ignoramus imbecile jackass jerk knucklehead liar loser lowlife lunatic maggot moron motherfucker
    nitwit numbskull nutcase parasite pathetic pervert prick psycho scoundrel scum scumbag shithead simpleton sleazy
    slob snob stupid sucker swine thug traitor trash twit vermin weasel weirdo wimp worthless wretch""".split()

_words = re.compile(r"[^\W\d_]+").findall


def word_terms(word: str) -> list[str]:
    """The terms a word can be recognised by: itself, or its beginning as ``stem*``."""
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) > n)]


def distinct_words(text: str | None) -> set[str]:
    return set(_words((text or "").lower()))


def find_hits(text: str | None, places: dict[str, int]) -> list[int]:
    """The number of distinct words of a text, then the places of the terms
    found in it, one for each distinct word that has one."""
    words = distinct_words(text)
    hits = (next((places[t] for t in word_terms(w) if t in places), None) for w in words)
    return [len(words), *sorted(k for k in hits if k is not None)]


@F.pandas_udf(T.ArrayType(T.StringType()))
def terms_of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([list({t for w in distinct_words(text) for t in word_terms(w)}) for text in batch])


@F.pandas_udf(T.LongType())
def text_sketch(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Smallest hash of a text's word triples, which near copies mostly share."""
    for batch in texts:
        words = [_words(t or "") for t in batch]
        yield pd.Series([min((crc32(" ".join(t).encode()) for t in zip(w, w[1:], w[2:])), default=0) for w in words])


def mine_terms(training: DataFrame) -> list[str]:
    """Terms over-represented in toxic texts (``text``, ``toxic``), strongest
    first by the likelihood ratio of their document counts.

    Near copies count as one text, the ratio must beat what the luckiest of all
    terms reaches by chance, and of terms that begin alike only the strongest
    stays."""
    training = training.withColumn("sketch", text_sketch("text")).dropDuplicates(["sketch"])
    sums = training.agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).first()
    toxic, clean = sums["t"] or 0, sums["n"] - (sums["t"] or 0)
    if not toxic or not clean:
        return list(GENERAL_INSULTS)
    counts = (
        training.select("toxic", F.explode(terms_of("text")).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    )
    share = (F.col("a") + F.col("b")) / (toxic + clean)
    strength = F.col("a") * F.log(F.col("a") / (share * toxic)) + F.when(
        F.col("b") > 0, F.col("b") * F.log(F.col("b") / (share * clean))
    ).otherwise(0)
    telling = (F.col("a") / toxic > 8 * F.col("b") / clean) & (strength > CHANCE_STRENGTH)
    mined = counts.where(telling).orderBy(strength.desc(), "term").limit(MAX_TERMS).select("term").collect()
    terms: list[str] = []
    for term in (r["term"] for r in mined):
        begin = term.rstrip("*")
        if not any(begin.startswith(t.rstrip("*")) or t.startswith(begin) for t in terms):
            terms.append(term)
    return terms or list(GENERAL_INSULTS)


def hit_matrix(found: list[list[int]], n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """From results of ``find_hits`` the hits per text and term, and per text
    the share of its words that are hits."""
    hits = np.zeros((len(found), n_terms))
    np.add.at(hits, (np.repeat(np.arange(len(found)), [len(f) - 1 for f in found]), [k for f in found for k in f[1:]]), 1)
    words = np.array([f[0] for f in found], float)
    return hits, hits.sum(axis=1) / np.maximum(words, 1)


def cast_votes(hits: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Votes of all voters (1 toxic, -1 clean, 0 abstains). A single hit in a
    long text is chance and counts as none."""
    n_hits = hits.sum(axis=1)
    by_chance = (n_hits == 0) | ((n_hits == 1) & (share < CHANCE_SHARE))
    clean = np.where(by_chance, -1, 0)
    lexicons = [(hits[:, k::LEXICONS] > 0).any(axis=1) for k in range(min(LEXICONS, hits.shape[1]))]
    votes = [np.where(hit & ~by_chance, 1, clean) for hit in lexicons]
    votes += [np.where(n_hits >= k, 1, clean) for k in (2, 3)]
    votes += [np.where(share >= high, 1, np.where(share <= low, -1, 0)) for low, high in ((0.002, 0.01), (0.004, 0.015))]
    return np.stack(votes, axis=1)


def posterior_labels(votes: np.ndarray, rounds: int = 40) -> np.ndarray:
    """P(toxic) of each text from a two-class model of the votes.

    Each voter has its own probabilities of every vote in either class (its
    accuracy). Correlations are taken from what the classes leave unexplained,
    and a voter weighs less the more others repeat it.
    """
    said = np.stack([votes == vote for vote in (-1, 0, 1)], axis=2).astype(float)
    prior = np.array([[4.0, 1.0, 1.0], [1.0, 1.0, 4.0]])[:, None, :]
    unexplained = votes - votes.mean(axis=0)
    toxic = None
    for _ in range(rounds):
        covariance = unexplained.T @ unexplained
        spread = np.sqrt(np.diag(covariance)) + 1e-6
        correlation = covariance / np.outer(spread, spread)
        weight = 1 / np.maximum(1, (correlation**2).sum(axis=1))
        if toxic is None:  # the start is the weighted majority
            toxic = 0.5 + 0.48 * (votes @ weight) / np.maximum(np.abs(votes) @ weight, 1e-9)
        classes = np.stack([1 - toxic, toxic])
        likely = np.einsum("cn,nvk->cvk", classes, said) + prior
        likely /= likely.sum(axis=2, keepdims=True)
        share = (classes.sum(axis=1) + 1) / (len(votes) + 2)
        log = np.einsum("nvk,cvk,v->cn", said, np.log(likely), weight) + np.log(share)[:, None]
        toxic = 1 / (1 + np.exp(np.clip(log[0] - log[1], -30, 30)))
        unexplained = votes - np.stack([1 - toxic, toxic], axis=1) @ (likely[:, :, 2] - likely[:, :, 0])
    return toxic


def _features(hits: np.ndarray, share: np.ndarray) -> np.ndarray:
    n_hits = hits.sum(axis=1)
    return np.column_stack([hits > 0, np.minimum(n_hits, 3), np.minimum(200 * share, 3), np.ones(len(hits))]).astype(float)


def train_classifier(features: np.ndarray, labels: np.ndarray, ridge: float = 0.05, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton's method."""
    weights = np.zeros(features.shape[1])
    penalty = np.full(features.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (p - labels) + penalty * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    terms: tuple[str, ...]
    weights: tuple[float, ...]

    def score(self, text: Column) -> Column:
        places = {term: k for k, term in enumerate(self.terms)}
        weights = np.array(self.weights)

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                hits = hit_matrix([find_hits(text, places) for text in texts], len(places))
                yield pd.Series(1 / (1 + np.exp(-_features(*hits) @ weights)))

        return score(text)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Fit on at most ``TRAINING_ROWS`` rows of ``labels`` (id, ``toxic``), chosen by a hash of the id."""
    chosen = (
        labels.where(F.col("toxic").isNotNull())
        .select(F.col(id).alias("id"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(TRAINING_ROWS)
    )
    training = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    terms = mine_terms(training)
    places = {term: k for k, term in enumerate(terms)}

    @F.pandas_udf("array<int>")
    def hits_of(texts: pd.Series) -> pd.Series:
        return pd.Series([find_hits(text, places) for text in texts])

    found = [r[0] for r in training.select(hits_of("text")).limit(TRAINING_ROWS).collect()]
    # One text per term keeps the classes apart when few or no labels exist.
    found += [[50, k, (k + 1) % len(terms)] for k in range(len(terms))] + [[50]] * len(terms)
    hits = hit_matrix(found, len(terms))
    labels_now = posterior_labels(cast_votes(*hits))
    return ToxicityModel(tuple(terms), tuple(train_classifier(_features(*hits), labels_now).tolist()))
