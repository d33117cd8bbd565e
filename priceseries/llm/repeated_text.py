"""Passages repeated across documents, removed by exact substring matching.

A byte is removed when a string of ``length`` bytes covers it that also starts in
a document with a smaller id, so the first document keeps every passage.

Every window of ``length`` bytes has an anchor: the position of its smallest
k-gram hash. Equal windows have equal anchors, so only windows whose anchor hash
occurs in several documents can repeat. The text around those anchors is
gathered by hash, its suffixes are sorted, and runs of suffixes that agree in
``length`` bytes give each window its owner, the smallest document that holds
it. Owners are told which windows are theirs; of the other windows with a shared
anchor each repeats an earlier document.

Messages are reduced before every shuffle to one per hash or text and batch. A
line in a third of all documents still gives as many different texts around its
ends as it has surroundings. The windows of such common anchors are therefore
gathered by all their bytes instead of by anchor: equal ones meet, different ones
spread over all tasks, and no sort grows with the number of documents.

Defined cases: null and short texts are kept as they are; rows with a null id
count as one document that comes first; repeated rows belong to one document and
don't remove each other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceseries.llm.common import discard, give_back_memory, stored, stored_at
from priceseries.llm.suffix_order import suffix_order
from priceseries.session import fresh_dir

LENGTH = 50
GRAM = 20
# Bytes of passages that are compared together; the last anchor may exceed them.
_SORTED_BYTES = 500_000
# Passages that a task holds before it hands them on.
_HELD_PASSAGES = 50_000
# Places of an anchor from which on its windows are gathered one by one. At most
# 65535, which is as far as a batch counts.
_COMMON = 4_000
_NO_ID = -(1 << 63)
# Odd factors for the eight-byte words of a k-gram.
_FACTORS = np.random.default_rng(1).integers(1, 1 << 63, 8, np.uint64) | np.uint64(1)


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of every ``gram`` bytes (8 to 64) from the eight-byte words in it."""
    n = len(data) - gram + 1
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    offsets = [*range(0, gram - 8, 8), gram - 8]
    whole = np.zeros(n, np.uint64)
    for offset, factor in zip(offsets, _FACTORS):
        whole += words[offset : offset + n] * factor
    whole ^= whole >> np.uint64(29)
    whole *= np.uint64(0xBF58476D1CE4E5B9)
    return whole ^ (whole >> np.uint64(32))


def window_anchors(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: their hashes, and the first and last window start of each."""
    none = np.empty(0, np.int64)
    if len(data) < length:
        return none.astype(np.uint64), none, none
    hashes = gram_hashes(data, gram)
    grams = length - gram + 1
    # The upper half of the hash, then the place: the leftmost of equal ones is
    # the smallest, so the choice depends on the window alone.
    smallest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < grams:
        step = min(width, grams - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    places = smallest.astype(np.uint32)
    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    last = np.concatenate([first[1:], [len(places)]]) - 1
    return hashes[places[first]], first, last


def _bytes_of(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def shared_anchors(texts: DataFrame, length: int, gram: int, buckets: int) -> DataFrame:
    """Rows (id, ``hashes``, ``common``): the anchor hashes of a document that others
    hold too. Each hash with many places is named in ``common`` of one document or more."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One question per hash and batch; hashes that two documents of the
        batch share are answered for the others at once (bucket -1)."""
        for batch in batches:
            own = [
                np.unique(window_anchors(np.frombuffer(_bytes_of(t), np.uint8), length, gram)[0], return_counts=True)
                for t in batch["text"]
            ]
            if not own:
                continue
            hashes = np.concatenate([h for h, _ in own])
            places = np.concatenate([n for _, n in own])
            ids = np.repeat(batch["id"].to_numpy(np.int64), [len(h) for h, _ in own])
            order = np.argsort(hashes, kind="stable")
            hashes, ids, places = hashes[order], ids[order], places[order]
            first = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)]
            again = ~first
            if again.any():
                yield pd.DataFrame({"bucket": -1, "hashes": [_short(hashes[again]).tobytes()], "ids": [ids[again].tobytes()], "known": [b""], "places": [b""]})
            known = np.concatenate([again[1:], [False]])[: len(hashes)][first]
            if len(places):
                places = np.minimum(np.add.reduceat(places, np.flatnonzero(first)), 65535).astype(np.uint16)
            hashes, ids = hashes[first], ids[first]
            bucket = (hashes % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((ids, bucket))
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = [(k, order[a:b]) for k, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
            yield pd.DataFrame({
                "bucket": [k for k, _ in rows],
                "hashes": [_short(hashes[o]).tobytes() for _, o in rows],
                "ids": [ids[o].tobytes() for _, o in rows],
                "known": [known[o].tobytes() for _, o in rows],
                "places": [places[o].tobytes() for _, o in rows],
            })
        give_back_memory()

    def answer(bucket: pd.DataFrame) -> pd.DataFrame:
        hashes = np.frombuffer(b"".join(bucket["hashes"]), np.uint32)
        ids = np.frombuffer(b"".join(bucket["ids"]), np.int64)
        known = np.frombuffer(b"".join(bucket["known"]), bool)
        places = np.frombuffer(b"".join(bucket["places"]), np.uint16)
        order = np.argsort(hashes, kind="stable")
        equal = hashes[order][1:] == hashes[order][:-1]
        first = np.flatnonzero(np.concatenate([[True], ~equal]))
        common = np.zeros(len(hashes), bool)
        common[order[first]] = np.add.reduceat(places[order], first, dtype=np.int64) >= _COMMON
        shared = known.copy()
        shared[order[1:][equal]] = True
        shared[order[:-1][equal]] = True
        return pd.DataFrame({"id": ids[shared], "hash": hashes[shared].astype(np.int64), "common": common[shared]})

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for hashes, ids in zip(batch["hashes"], batch["ids"]):
                yield pd.DataFrame({"id": np.frombuffer(ids, np.int64), "hash": np.frombuffer(hashes, np.uint32).astype(np.int64), "common": False})

    path = fresh_dir(texts.sparkSession, "anchors")
    asked = stored_at(texts.mapInPandas(ask, "bucket long, hashes binary, ids binary, known binary, places binary"), path)
    answered = asked.where("bucket >= 0").groupBy("bucket").applyInPandas(answer, "id long, hash long, common boolean")
    answered = answered.unionByName(asked.where("bucket < 0").mapInPandas(unpack, "id long, hash long, common boolean"))
    common = F.collect_set(F.when(F.col("common"), F.col("hash"))).alias("common")
    shared = stored(answered.groupBy("id").agg(F.collect_set("hash").alias("hashes"), common), "shared")
    discard(texts.sparkSession, path)
    return shared


def owned_windows(passages: list[bytes], ids: np.ndarray, length: int) -> np.ndarray:
    """For every passage a bit mask of the windows of which its document is the
    smallest holder. Windows repeat only in passages given together."""
    sizes = np.array([len(p) for p in passages])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    joined = b"\0".join(passages) + b"\0"
    data = np.frombuffer(joined, np.uint8)
    symbols = data.astype(np.int64) + 1
    symbols[starts + sizes] = 0  # ends a passage; smaller than any byte
    order = np.array(suffix_order(symbols.tolist()))
    passage = np.repeat(np.arange(len(passages)), sizes + 1)
    offset = np.arange(len(data)) - starts[passage]
    order = order[offset[order] + length <= sizes[passage[order]]]
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    run = np.zeros(len(order), np.int64)
    for k in range(1, len(order), 100_000):
        now = order[k - 1 : k + 100_000]
        run[k : k + 100_000] = (windows[now[1:]] != windows[now[:-1]]).any(axis=1)
    first = np.flatnonzero(np.concatenate([[True], run[1:] > 0]))
    holder = ids[passage[order]]
    owner = np.repeat(np.minimum.reduceat(holder, first), np.diff(np.append(first, len(order))))
    masks = np.zeros(len(passages), np.int64)
    mine = holder == owner
    np.bitwise_or.at(masks, passage[order[mine]], np.int64(1) << offset[order[mine]])
    return masks


def shared_stretches(passages: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and last window of every passage that another place repeats (0 and -1
    if there is none), by their hashes. Few passages have any, and short ones."""
    sizes = np.array([len(p) for p in passages])
    starts = np.cumsum(sizes) - sizes
    passage = np.repeat(np.arange(len(passages)), sizes - length + 1)
    windows = sizes - length + 1
    offset = np.arange(len(passage)) - np.repeat(np.cumsum(windows) - windows, windows)
    hashes = gram_hashes(np.frombuffer(b"".join(passages), np.uint8), length)[starts[passage] + offset]
    order = np.argsort(hashes)
    equal = hashes[order[1:]] == hashes[order[:-1]]
    repeated = np.zeros(len(hashes), bool)
    repeated[order[1:][equal]] = True
    repeated[order[:-1][equal]] = True
    first, last = np.zeros(len(passages), np.int64), np.full(len(passages), -1)
    at = np.flatnonzero(repeated)
    last[passage[at]] = offset[at]  # the highest place is written last
    first[passage[at[::-1]]] = offset[at[::-1]]
    return first, last


def every_window(passages: list[bytes], length: int) -> np.ndarray:
    """The bit masks of passages whose windows all belong to them."""
    return (np.int64(1) << (np.array([len(p) for p in passages], np.int64) - length + 1)) - 1


def passage_owners(passages: list[bytes], anchors: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """As :func:`owned_windows`, for passages in the order of their anchors and ids.

    Only stretches that repeat are sorted, and of equal ones the first. All other
    windows belong to their own document."""
    masks = every_window(passages, length)
    first, last = shared_stretches(passages, length)
    stretches: dict[tuple[int, bytes], int] = {}
    alike: dict[int, list[int]] = {}
    for k in np.flatnonzero(last >= 0).tolist():
        stretch = int(anchors[k]), passages[k][first[k] : last[k] + length]
        alike.setdefault(stretches.setdefault(stretch, k), []).append(k)
    if not alike:
        return masks
    leading = np.array(list(alike))
    several = np.isin(anchors[leading], anchors[leading][1:][anchors[leading][1:] == anchors[leading][:-1]])
    owned = {k: (1 << int(last[k] - first[k] + 1)) - 1 for k in leading.tolist()}
    if several.any():
        sorted_ones = leading[several]
        texts = [passages[k][first[k] : last[k] + length] for k in sorted_ones.tolist()]
        owned.update(zip(sorted_ones.tolist(), owned_windows(texts, ids[sorted_ones], length).tolist()))
    for k, members in alike.items():
        for j in members:
            mine = owned[k] if ids[j] == ids[k] else 0
            whole = (1 << int(last[j] - first[j] + 1)) - 1
            masks[j] ^= (whole ^ mine) << int(first[j])
    return masks


def _digest(passage: bytes) -> int:
    return xxhash.xxh64_intdigest(passage) - (1 << 63)


def _stretches(data: bytes, shared: np.ndarray, common: np.ndarray, length: int, gram: int) -> Iterator[tuple[int, int, int]]:
    """Where windows of shared anchors start: what they are gathered by, and the
    first and last start. Windows of common anchors stand alone."""
    anchors, first, last = window_anchors(np.frombuffer(data, np.uint8), length, gram)
    short = _short(anchors)
    chosen = np.isin(short, shared)
    alone = np.isin(short[chosen], common)
    for anchor, a, b, single in zip(*(x.tolist() for x in (anchors[chosen], first[chosen], last[chosen], alone))):
        if single:
            for start in range(a, b + 1):
                yield _digest(data[start : start + length]), start, start
        else:
            yield anchor - (1 << 63), a, b


def remove_repeats(
    docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = LENGTH, gram: int = GRAM
) -> DataFrame:
    """One row per document: ``doc`` (the input columns but the text, as a
    struct), ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes)
    and ``kept`` (the remaining bytes)."""
    if length - gram > 62:
        raise ValueError("a window may hold at most 63 k-grams")
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id).cast("long"), F.lit(_NO_ID)).alias("id")
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("doc")
    texts = docs.select(key, F.col(text).alias("text"), others)
    shared = shared_anchors(texts.select("id", "text"), length, gram, buckets)
    # At most one anchor in _COMMON places of the whole table.
    named = shared.select(F.explode("common").alias("hash")).distinct().collect()
    common = np.array(sorted(r["hash"] for r in named), np.uint32)
    shared = shared.drop("common")

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The text around shared anchors, once for many documents with the smallest of them."""
        smallest: dict[bytes, tuple[int, int]] = {}

        def handed_on() -> pd.DataFrame:
            anchors, ids = zip(*smallest.values()) if smallest else ((), ())
            found = pd.DataFrame({"anchor": np.array(anchors, np.int64), "passage": list(smallest), "id": np.array(ids, np.int64)})
            smallest.clear()
            return found

        for batch in batches:
            for id, text, hashes in zip(batch["id"], batch["text"], batch["hashes"]):
                if len(smallest) > _HELD_PASSAGES:
                    yield handed_on()
                data = _bytes_of(text)
                for anchor, a, b in _stretches(data, hashes, common, length, gram):
                    passage = data[a : b + length]
                    seen = smallest.get(passage)
                    if seen is None or id < seen[1]:
                        smallest[passage] = (anchor, id)
        yield handed_on()
        give_back_memory()

    # Both joins with the texts have the same columns, so the texts are shuffled once.
    gathered = texts.join(shared, "id").mapInPandas(passages, "anchor long, passage binary, id long")

    def own(bucket: pd.DataFrame) -> pd.DataFrame:
        """Sort the passages of whole anchors together; a lone passage owns its windows."""
        bucket = bucket.sort_values(["anchor", "id"]).drop_duplicates(["anchor", "passage"], ignore_index=True)
        anchor, ids = bucket["anchor"].to_numpy(), bucket["id"].to_numpy()
        texts = bucket["passage"].to_list()
        masks = every_window(texts, length)
        starts = np.append(np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])), len(anchor))
        together: list[int] = []
        size = 0
        for a, b in zip(starts.tolist(), starts[1:].tolist()):
            if b - a > 1:
                together += range(a, b)
                size += sum(len(t) + 1 for t in texts[a:b])
            if together and (size >= _SORTED_BYTES or b == len(anchor)):
                masks[together] = passage_owners([texts[k] for k in together], anchor[together], ids[together], length)
                together, size = [], 0
        owning = np.flatnonzero(masks)
        return pd.DataFrame({"id": ids[owning], "passage": [_digest(texts[k]) for k in owning.tolist()], "mask": masks[owning]})

    owned = (
        gathered.groupBy(F.pmod("anchor", F.lit(buckets)).alias("bucket")).applyInPandas(own, "id long, passage long, mask long")
        .groupBy("id").agg(F.collect_list("passage").alias("passages"), F.collect_list("mask").alias("masks"))
    )
    verdicts = shared.join(owned, "id", "left")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut_texts(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([_cut(*row, common, length, gram) for row in zip(*batch)], columns=["n_bytes", "n_removed", "n_spans", "kept"])
        give_back_memory()

    # Called so, a later filter on its result doesn't make Spark cut every text twice.
    cut = cut_texts.asNondeterministic()
    return (
        texts.join(verdicts, "id", "left")
        .select("doc", cut("text", "hashes", "passages", "masks").alias("cut")).select("doc", "cut.*")
    )


def _cut(text: str | None, shared, passages, masks, common: np.ndarray, length: int, gram: int) -> tuple[int, int, int, bytes]:
    data = _bytes_of(text)
    if shared is None or len(data) < length:
        return len(data), 0, 0, data
    mine = {} if passages is None else dict(zip(passages.tolist(), masks.tolist()))
    removed = np.zeros(len(data) + 1, np.int64)
    for _, a, b in _stretches(data, shared, common, length, gram):
        mask = mine.get(_digest(data[a : b + length]), 0)
        if mask == 0:
            removed[a] += 1
            removed[b + length] -= 1
        elif mask != (1 << (b - a + 1)) - 1:
            for start in range(a, b + 1):
                if not mask >> (start - a) & 1:
                    removed[start] += 1
                    removed[start + length] -= 1
    gone = np.cumsum(removed[:-1]) > 0
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()
