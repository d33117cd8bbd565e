"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The leaves of every group form a tree, and the groups' digests in turn form the
tree of the root. Both trees are computed by time-forward processing. Nodes are
taken in the order of their labels, level by level, and a priority queue ordered by
label hands their digests to their parents. Then the labels are swept in reverse:
every node hands its children the part of their proofs that lies above them, until
these reach the leaves.

The queue is external. A task holds the part of it that belongs to one block of
neighbouring nodes; what leaves a block, a digest upwards or a proof downwards, is
delivered by a shuffle sorted by label. A group of any size is many blocks, and each
sweep over the blocks leaves one node of every block.

Defined cases: rows with a null group form a group of their own, which comes first;
null ids come first in their group; rows that repeat an id stand in the order of
their digests; an empty table gives an empty manifest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceseries.llm.common import numbered, stored

CHILDREN = 3
# Levels that one sweep climbs within a block, and the nodes that such a block may hold.
LEVELS = 6
BLOCK = CHILDREN**LEVELS
# Rows of a group that are placed together; a larger group is placed in parts.
_STRETCH = 100_000

_PROOF = "array<struct<before:string,after:string>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of the values in turn: the length of each in bytes, a colon and its
    text, or a dash for null, so that no two rows give the same bytes."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.reduce(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings' digests from the leaf's level to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def deliver_up(digests: list[str], levels: int) -> tuple[str, list[tuple[tuple[int, int], list[str]]]]:
    """The digest ``levels`` above neighbouring nodes, and every node on the way
    (level and place) with the digests that its children delivered."""
    queue = [(1, *divmod(k, CHILDREN), digest) for k, digest in enumerate(digests)]
    nodes = []
    while queue[0][0] <= levels:
        label, children = queue[0][:2], []
        while queue and queue[0][:2] == label:
            children.append(heappop(queue)[3])
        nodes.append((label, children))
        level, place = label
        heappush(queue, (level + 1, *divmod(place, CHILDREN), sha256("".join(children).encode()).hexdigest()))
    return queue[0][3], nodes


def deliver_down(nodes: list[tuple[tuple[int, int], list[str]]], above: list[tuple[str, str]], leaves: int) -> list[list[tuple[str, str]]]:
    """The proof of every leaf, from what ``deliver_up`` met and the proof above it."""
    if not nodes:
        return [above]
    waiting = {nodes[-1][0]: above}
    for (level, place), children in reversed(nodes):
        proof = waiting.pop((level, place))
        for k in range(len(children)):
            step = "".join(children[:k]), "".join(children[k + 1 :])
            waiting[level - 1, CHILDREN * place + k] = [step, *proof]
    return [waiting[0, k] for k in range(leaves)]


def _climbed(size: int) -> int:
    """Levels that a tree with ``size`` nodes climbs in one sweep."""
    levels = 0
    while size > 1 and levels < LEVELS:
        size = -(-size // CHILDREN)
        levels += 1
    return levels


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, int, list[tuple]]]:
    """Rows (tree, block, ...) that arrive together, block by block."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    for (tree, block), members in groupby(rows, key=lambda row: row[:2]):
        yield tree, block, list(members)


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Rows in frames of bounded size."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 5_000:
            yield pd.DataFrame(held, columns=columns)
            held = []
    yield pd.DataFrame(held, columns=columns)


def _sweep_up(nodes: DataFrame) -> DataFrame:
    """The nodes that the blocks of ``nodes`` (tree, size, position, digest) leave."""

    def climb(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def tops() -> Iterator[tuple]:
            for tree, block, members in _blocks(batches):
                size = members[0][2]
                top, _ = deliver_up([row[4] for row in members], _climbed(size))
                yield tree, -(-size // BLOCK), block, top

        yield from _frames(tops(), ["tree", "size", "position", "digest"])

    block = F.floor(F.col("position") / BLOCK).alias("block")
    dealt = nodes.select("tree", block, "size", "position", "digest").repartition("tree", "block").sortWithinPartitions("tree", "block", "position")
    return dealt.mapInPandas(climb, "tree long, size long, position long, digest string")


def _sweep_down(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Proofs of ``nodes``, with those of their blocks (tree, position, subroot, root, proof)."""

    def descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def proofs() -> Iterator[tuple]:
            for tree, _, (message, *members) in _blocks(batches):
                _, met = deliver_up([row[4] for row in members], _climbed(members[0][2]))
                steps = [(step["before"], step["after"]) for step in message[7]]
                for row, proof in zip(members, deliver_down(met, steps, len(members))):
                    yield tree, row[3], message[5], message[6], [{"before": b, "after": a} for b, a in proof]

        yield from _frames(proofs(), ["tree", "position", "subroot", "root", "proof"])

    block = F.floor(F.col("position") / BLOCK).alias("block")
    none = F.lit(None)
    waiting = nodes.select(
        "tree", block, "size", "position", "digest",
        none.cast("string").alias("subroot"), none.cast("string").alias("root"), none.cast(_PROOF).alias("proof"),
    )
    # Position -1 puts a block's message before its nodes.
    messages = above.select(
        "tree", F.col("position").alias("block"), F.lit(0).cast("long").alias("size"), F.lit(-1).cast("long").alias("position"),
        F.lit("").alias("digest"), "subroot", "root", "proof",
    )
    dealt = waiting.unionByName(messages).repartition("tree", "block").sortWithinPartitions("tree", "block", "position")
    return dealt.mapInPandas(descend, f"tree long, position long, subroot string, root string, proof {_PROOF}")


def prove(nodes: DataFrame) -> DataFrame:
    """``tree``, ``position``, ``subroot``, ``root`` and ``proof`` of every node.

    ``nodes`` is a stored table of ``tree`` (its label), ``size`` (nodes of that tree),
    ``position`` in it from 0, and ``digest``."""
    n, largest = nodes.agg(F.count("*"), F.max("size")).first()
    if n <= 1:
        return nodes.select(
            "tree", "position", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(_PROOF).alias("proof")
        )
    if largest > 1:
        return _sweep_down(nodes, prove(stored(_sweep_up(nodes), "nodes")))
    # Every tree has become one node. Together they are the leaves of the last tree.
    ordered = numbered(nodes, [F.col("tree")])
    leaves = stored(
        ordered.select(F.lit(0).cast("long").alias("tree"), F.lit(n).cast("long").alias("size"), F.col("number").alias("position"), "doc.digest", F.col("doc.tree").alias("group")),
        "subroots",
    )
    proofs = prove(leaves.drop("group")).select("position", "root", "proof")
    return leaves.join(proofs, "position").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "root", "proof"
    )


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves (doc, group, id, digest) with their tree, its size and their position.
    A tree is labelled by the number of its first leaf in the whole table."""
    ordered = stored(numbered(leaves, [F.col("group"), F.col("id"), F.col("digest")]).select("number", "doc.*"), "leaves")
    stretch = F.floor(F.col("number") / _STRETCH)
    parts = ordered.groupBy("group", stretch.alias("stretch")).agg(F.min("number").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("group")
    trees = parts.select(
        F.col("group").alias("of"), "stretch", F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("size")
    )
    same = F.col("group").eqNullSafe(F.col("of")) & (stretch == F.col("stretch"))
    return ordered.join(trees, same).select("doc", "tree", "size", (F.col("number") - F.col("tree")).alias("position"), "digest")


def build_manifest(docs: DataFrame, hashed: list[str], group: str = "source", id: str = "doc_id", kept: list[str] | None = None) -> DataFrame:
    """One row per document: ``doc`` (a struct of the columns ``kept``, by default the
    id), ``leaf`` (the digest of the columns ``hashed``), ``subroot`` of its group,
    ``root`` and ``proof``: for every level the siblings before and after."""
    leaves = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept or [id]]).alias("doc"),
        F.col(group).alias("group"),
        F.col(id).alias("id"),
        row_digest([F.col(c) for c in hashed]).alias("digest"),
    )
    placed = stored(_placed(stored(leaves, "digests")), "placed")
    proofs = prove(placed.drop("doc"))
    return placed.join(proofs, ["tree", "position"]).select("doc", F.col("digest").alias("leaf"), "subroot", "root", "proof")
