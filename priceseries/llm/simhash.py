"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in at most ``max_bits`` bits are linked, and linked
documents form components. A fingerprint is cut into ``max_bits + 2`` blocks; two
linked fingerprints agree in at least two of them, so they meet in the shard of
those two blocks. Each shard keeps its fingerprints in a BK-tree, whose children
are keyed by their Hamming distance to the parent, and a search follows only the
edges within the radius. A shard with many fingerprints is split into several
trees, each searched by the rest of its shard.

Equal fingerprints are one node, and a shard reports a spanning forest of its
links instead of all pairs, so large groups of copies stay cheap.

Defined cases: null, empty and blank texts have fingerprint zero and are linked
like any other; repeated rows get the same component; rows with a null id take
the component of their fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from priceseries.llm.common import stored

MAX_BITS = 3
SHINGLE_WORDS = 3
HASH_SEED = 42
# Fingerprints in one tree.
TREE_SIZE = 1000
# A fingerprint is common if more than one in so many documents has it.
COMMON_SHARE = 1000


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over word shingles, as a signed integer."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(width, len(words))
    starts = np.concatenate([[0], ends[:-width] + 1]) if len(words) > width else [0]
    digest = xxhash.xxh64_intdigest
    shingles = zip(np.asarray(starts).tolist(), ends[width - 1 :].tolist())
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 10_000):
        part = hashes[k : k + 10_000].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(width: int):
    @F.pandas_udf(T.LongType())
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, width) for t in batch], dtype="int64")

    return fingerprints


class BKTree:
    """Bit strings by Hamming distance; children are keyed by their distance to the parent."""

    def __init__(self) -> None:
        self.nodes: list[tuple[int, int, dict]] = []

    def add(self, bits: int, item: int) -> None:
        node = (bits, item, {})
        if self.nodes:
            children = self.nodes[0]
            while children is not None:
                distance = (bits ^ children[0]).bit_count()
                parent, children = children, children[2].get(distance)
            parent[2][distance] = node
        self.nodes.append(node)

    def within(self, bits: int, radius: int) -> list[int]:
        found, todo = [], self.nodes[:1]
        while todo:
            node_bits, item, children = todo.pop()
            distance = (bits ^ node_bits).bit_count()
            if distance <= radius:
                found.append(item)
            if children:
                todo += [c for d, c in children.items() if distance - radius <= d <= distance + radius]
        return found


def link_group(bits: list[int], in_tree: list[bool], probes: list[bool], radius: int) -> list[tuple[int, int]]:
    """A spanning forest, as (member, root) places, of the links between the
    members that are in the tree and those that search it."""
    root = list(range(len(bits)))

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    tree = BKTree()
    for k in (k for k, inside in enumerate(in_tree) if inside and not probes[k]):
        tree.add(bits[k], k)
    for k in (k for k, probe in enumerate(probes) if probe):
        for other in tree.within(bits[k], radius):
            a, b = find(k), find(other)
            root[max(a, b)] = min(a, b)
        if in_tree[k]:
            tree.add(bits[k], k)
    return [(k, find(k)) for k in range(len(bits)) if find(k) != k]


def shard_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a`` > ``b``) between the nodes of ``fingerprints`` (bits, node)."""
    blocks = max_bits + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    signed = [((m1 | m2) ^ (1 << 63)) - (1 << 63) for m1, m2 in combinations(masks, 2)]
    keys = F.array(*[F.struct(F.lit(k).alias("pair"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared")) for k, m in enumerate(signed)])
    shards = fingerprints.select("bits", "node", F.explode(keys).alias("shard")).select("bits", "node", "shard.*")
    crowded = shards.groupBy("pair", "shared").count().where(F.col("count") > TREE_SIZE)
    crowded = crowded.select("pair", "shared", F.ceil(F.col("count") / TREE_SIZE).cast("int").alias("trees"))
    trees = F.coalesce("trees", F.lit(1))
    split = (
        shards.join(crowded, ["pair", "shared"], "left")
        .withColumn("own", F.pmod(F.xxhash64("bits"), trees).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), trees - 1)))
        .select(
            "bits", "node", "pair", "shared", "own",
            F.least("own", "other").alias("tree"),
            F.greatest("own", "other").alias("searched_by"),
        )
    )
    group = ["pair", "shared", "tree", "searched_by"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            starts = _group_starts(batch, group)
            # The last group may go on in the next batch.
            rest = batch.iloc[starts[-1] :]
            yield _links_of(batch.iloc[: starts[-1]], starts, max_bits)
        if rest is not None and len(rest):
            yield _links_of(rest, np.array([0, len(rest)]), max_bits)

    return (
        split.repartition(*group).sortWithinPartitions(*group).mapInPandas(link, "a long, b long").distinct()
    )


def _group_starts(rows: pd.DataFrame, group: list[str]) -> np.ndarray:
    changed = np.zeros(len(rows), bool)
    changed[:1] = True
    for column in group:
        values = rows[column].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def _links_of(rows: pd.DataFrame, starts: np.ndarray, radius: int) -> pd.DataFrame:
    bits = rows["bits"].to_numpy().view(np.uint64)
    nodes, own = rows["node"].to_numpy(), rows["own"].to_numpy()
    tree, searched_by = rows["tree"].to_numpy(), rows["searched_by"].to_numpy()
    found: list[tuple[int, int]] = []
    for k in np.flatnonzero(np.diff(starts) > 1):
        a, b = starts[k], starts[k + 1]
        links = link_group(
            bits[a:b].tolist(), (own[a:b] == tree[a:b]).tolist(), (own[a:b] == searched_by[a:b]).tolist(), radius
        )
        found += [(nodes[a + x], nodes[a + y]) for x, y in links]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    return pd.DataFrame({"a": pairs.max(axis=1), "b": pairs.min(axis=1)})


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node that is not the smallest of its
    component, from links ``a`` > ``b``.

    Each round hangs the larger neighbours of every node, then the smaller ones,
    on the smallest neighbour, until all components are stars. The number of
    rounds grows with the logarithm of the longest chain.
    """
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(smaller.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: its id, ``bits`` (fingerprint) and ``component``,
    the smallest id that links lead to."""
    hashed = stored(docs.select(F.col(id).alias("id"), _fingerprints(width)(F.col(text)).alias("bits")), "fingerprints")
    distinct = hashed.groupBy("bits").agg(F.min("id").cast("long").alias("node"), F.count("*").alias("copies"))
    distinct = stored(distinct, "distinct-fingerprints")
    components = connected_components(shard_links(distinct.where("node is not null"), max_bits))
    nodes = distinct.join(components, "node", "left").select("bits", "copies", F.coalesce("component", "node").alias("component"))
    # A fingerprint of many copies would be one task of the join. Those that hold over a
    # thousandth of all documents are fewer than a thousand, so they are broadcast.
    least = distinct.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0] // COMMON_SHARE
    common = stored(nodes.where(F.col("copies") > least), "common-fingerprints")
    marked = hashed.join(F.broadcast(common.select("bits", "component", F.lit(True).alias("common"))), "bits", "left")
    rest = marked.where("common is null").select("id", "bits").join(nodes.where(F.col("copies") <= least), "bits")
    columns = [F.col("id").alias(id), "bits", "component"]
    return marked.where("common").select(*columns).unionAll(rest.select(*columns))
