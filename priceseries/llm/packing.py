"""Packing documents into training sequences by power-of-two decomposition.

A document's token ids are cut into pieces whose lengths are powers of two:
as many of the longest length as fit, then the binary digits of the rest. Each
piece is a sequence of its own, so no sequence crosses documents and none needs
padding; batches are drawn from buckets of equal length.

Defined cases: a null or empty text gives one piece holding the end id; repeated
rows are packed each for itself; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceseries.llm.common import find_words, give_back_memory

MAX_LENGTH = 4096
END_ID = 2

# Words are encoded once and looked up again. A worker holds this many, about 300 bytes
# each; with fewer, words that were dropped are encoded again.
CACHED_WORDS = 1_000_000
_CACHED_LENGTH = 40
# Words encoded at a time; an encoding takes far more room than its ids.
_ENCODED_WORDS = 100_000
# Marks that may follow a word.
_MARKS = ".,;:!?)"
# Characters of text split into words at a time.
_CHUNK_CHARS = 2_000_000


@lru_cache(maxsize=2)
def word_encoder(path: str, cached_words: int = CACHED_WORDS) -> Callable[[list[str]], Iterator[bytes]]:
    """A function from texts to their token ids as little-endian 32-bit integers.

    For vocabularies whose pre-tokenizer drops white space, so that a text's
    ids are the ids of its words in turn.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    known: dict[str, bytes] = {}

    def encode_words(words: list[str]) -> Iterator[bytes]:
        for start in range(0, len(words), _ENCODED_WORDS):
            for e in tokenizer.encode_batch_fast(words[start : start + _ENCODED_WORDS], add_special_tokens=False):
                yield pack(f"<{len(e.ids)}I", *e.ids)

    def learn(words: set[str]) -> None:
        """Add words to the known ones. Marks that follow a letter are tokens of
        their own, so the word before them is encoded once whatever follows it."""
        stems = {w: stem for w in words if (stem := w.rstrip(_MARKS)) != w and stem[-1:].isascii() and stem[-1:].isalpha()}
        plain = words.difference(stems).union(stems.values(), (w[len(stem) :] for w, stem in stems.items()))
        new = list(plain.difference(known))
        known.update(zip(new, encode_words(new)))
        known.update((w, known[stem] + known[w[len(stem) :]]) for w, stem in stems.items())

    def encode(texts: list[str]) -> Iterator[bytes]:
        # str.split also splits at four control characters that are no white space to the tokenizer.
        split = [find_words(t) if any(c in t for c in "\x1c\x1d\x1e\x1f") else t.split() for t in texts]
        if len(known) > cached_words:
            known.clear()
        new = set().union(*split).difference(known)
        learn(new)
        for words in split:
            yield b"".join(map(known.__getitem__, words))
        for word in new:
            if len(word) > _CACHED_LENGTH:
                known.pop(word, None)
                known.pop(word.rstrip(_MARKS), None)

    return encode


def piece_lengths(n: int, longest: int = MAX_LENGTH) -> Iterator[int]:
    """``n`` as a sum of powers of two, longest first."""
    while n:
        length = min(longest, 1 << (n.bit_length() - 1))
        yield length
        n -= length


def _chunks(texts: pd.Series) -> Iterator[tuple[int, list[str]]]:
    start, chunk, size = 0, [], 0
    for k, text in enumerate(texts):
        chunk.append(text or "")
        size += len(chunk[-1])
        if size >= _CHUNK_CHARS:
            yield start, chunk
            start, chunk, size = k + 1, [], 0
    if chunk:
        yield start, chunk


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id: str = "doc_id",
    text: str = "text",
    end_id: int = END_ID,
    longest: int = MAX_LENGTH,
    cached_words: int = CACHED_WORDS,
) -> DataFrame:
    """One row per piece: the document's id, ``start`` in its ids, ``length``,
    ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``."""
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_encoder(tokenizer, cached_words)
        for batch in batches:
            for first, texts in _chunks(batch["text"]):
                rows = []
                for k, ids in enumerate(encode(texts), first):
                    ids += end
                    start, total = 0, len(ids) // 4
                    for length in piece_lengths(total, longest):
                        rows.append((batch["id"].iat[k], start, length, ids[4 * start : 4 * (start + length)], total))
                        start += length
                yield pd.DataFrame(rows, columns=["id", "start", "length", "ids", "doc_tokens"])
        give_back_memory()

    id_type = docs.schema[id].dataType.simpleString()
    pieces = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInPandas(
        cut, f"id {id_type}, start long, length long, ids binary, doc_tokens long"
    )
    return pieces.select(
        F.col("id").alias(id),
        "start",
        "length",
        "ids",
        "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def write_length_buckets(pieces: DataFrame, path: str) -> None:
    """The sequences in one folder per length, ready to batch without padding."""
    pieces.write.partitionBy("length").parquet(path)
