"""Approximate nearest neighbours by a forest of random-projection trees.

Every tree halves a bounded sample of the vectors again and again along random
directions. A query walks all trees through one shared priority queue, nearest
split first, until it has seen as many leaves as the sample needed to find its
true neighbours. All vectors of those leaves are then ranked by exact cosine, in
blocks of vectors and queries, so that no leaf is the work of one task.

Equal vectors are one entry with their smallest ids, of which no query can need
more than its number of neighbours and one.

Defined cases: vectors that are null, zero, of another length than most, or hold
a null or non-finite component take no part; ties go to the smaller id; with few
vectors all of them are returned; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 10_000
TREES = 4
# Sample rows in a leaf: with small leaves a search leaves out more of what is far.
LEAF_ROWS = 25
# Share of the sample's true neighbours that the searched leaves must hold.
SAMPLE_RECALL = 0.94
_PROBES = 200
# Vectors, and queries, of one leaf that meet in one task.
_BLOCK_ROWS = 4096


class ProjectionForest:
    """Balanced trees; node k of a tree has the children 2k + 1 and 2k + 2."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, leaf_rows: int = LEAF_ROWS, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.depth = max(0, int(np.log2(max(1, len(sample) / leaf_rows))))
        self.leaves = 1 << self.depth
        shape = (trees, self.leaves - 1)
        self.directions = rng.standard_normal((*shape, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.splits = np.zeros(shape)
        self.searched_leaves = trees * self.leaves
        for tree in range(trees):
            groups = [np.arange(len(sample))]
            for node in range(self.leaves - 1):
                along = sample[groups[node]] @ self.directions[tree, node]
                self.splits[tree, node] = np.median(along) if len(along) else 0.0
                above = along > self.splits[tree, node]
                groups += [groups[node][~above], groups[node][above]]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through the forest."""
        found = []
        for tree, (directions, splits) in enumerate(zip(self.directions, self.splits)):
            node = np.zeros(len(vectors), int)
            for _ in range(self.depth):
                above = np.einsum("nd,nd->n", vectors, directions[node]) > splits[node]
                node = 2 * node + 1 + above
            found.append(tree * self.leaves + node - (self.leaves - 1))
        return np.stack(found, axis=1)

    def search(self, vector: np.ndarray, limit: int | None = None) -> list[int]:
        """Leaves in the order of the shared queue: by the squared distances to
        the splits that the way to them takes on the wrong side, summed."""
        margins = self.directions @ vector - self.splits
        queue = [(0.0, tree, 0) for tree in range(len(margins))]
        found: list[int] = []
        while queue and len(found) < (limit or self.searched_leaves):
            far, tree, node = heapq.heappop(queue)
            while node < self.leaves - 1:
                margin = margins[tree, node]
                near = 2 * node + 1 + (margin > 0)
                heapq.heappush(queue, (far + margin * margin, tree, 4 * node + 3 - near))
                node = near
            found.append(tree * self.leaves + node - (self.leaves - 1))
        return found

    def fit_search(self, sample: np.ndarray, k: int) -> None:
        """Search as many leaves as the sample's own neighbours need."""
        probes = sample[:: max(1, len(sample) // _PROBES)]
        order = np.argsort(-(probes @ sample.T), axis=1)[:, 1 : k + 1]
        leaves = self.leaves_of(sample)
        needed = []
        for probe, neighbours in zip(probes, order):
            place = np.empty(len(self.directions) * self.leaves, int)
            place[self.search(probe, len(place))] = np.arange(len(place))
            needed += place[leaves[neighbours]].min(axis=1).tolist()
        if needed:
            self.searched_leaves = 1 + int(np.quantile(needed, SAMPLE_RECALL, method="higher"))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _block(ids: pd.Series, blocks: int) -> np.ndarray:
    """One of ``blocks`` for each id, whatever the ids have in common."""
    return (pd.util.hash_array(ids.to_numpy(np.int64)) % np.uint64(blocks)).astype(np.int64)


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Unit vectors as rows, in double precision."""
    rows = np.stack(vectors.to_list()).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Rows (``query_id``, ``rank``, id, ``score``): the ``k`` nearest of each query row."""
    rows = vectors.where(usable(F.col(vector))).select(
        F.col(id).alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")
    )
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("count"), F.count_if("query").alias("queries"))
    size = sizes.orderBy(F.desc("count"), "size").first()
    result = "query_id long, rank int, id long, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], result).withColumnRenamed("id", id)
    rows = rows.where(F.size("vector") == size["size"])

    by_id = Window.partitionBy("vector").orderBy("id")
    entries = (
        rows.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    sample = _matrix(rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"])
    forest = ProjectionForest(sample)
    forest.fit_search(sample, k)
    # A leaf is a grid of blocks: each of its vectors goes to a row of them, each query to a column.
    across = 1 + size["count"] // (forest.leaves * _BLOCK_ROWS)
    down = 1 + size["queries"] * forest.searched_leaves // (TREES * forest.leaves * _BLOCK_ROWS)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                first = forest.leaves_of(_matrix(batch["vector"])) * across + _block(batch["ids"].str[0], across)[:, None]
                blocks = (first[:, :, None] * down + np.arange(down)).reshape(len(batch), -1)
                yield batch.assign(leaf=list(blocks)).explode("leaf")[["leaf", "query_id", "ids", "vector"]]

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 100):
                some = batch.iloc[start : start + 100]
                leaves = np.array([forest.search(v) for v in _matrix(some["vector"])])
                blocks = (leaves[:, :, None] * across + np.arange(across)).reshape(len(some), -1)
                blocks = blocks * down + _block(some["query_id"], down)[:, None]
                yield some.assign(leaf=list(blocks)).explode("leaf")[["leaf", "query_id", "ids", "vector"]]

    kind = rows.schema["vector"].dataType.simpleString()
    placed = f"leaf long, query_id long, ids array<long>, vector {kind}"
    no_id = F.lit(None).cast("long").alias("query_id")
    indexed = entries.select("vector", F.col("ids").cast("array<long>").alias("ids"), no_id).mapInPandas(index, placed)
    asked = (
        rows.where("query").select("vector", F.lit(None).cast("array<long>").alias("ids"), F.col("id").cast("long").alias("query_id"))
        .mapInPandas(ask, placed)
    )

    def rank(leaf: pd.DataFrame) -> pd.DataFrame:
        """The best entries of one leaf for each query that searches it."""
        leaf = leaf.sort_values("ids", key=lambda ids: ids.str[0], kind="stable")  # so that ties go to smaller ids
        inside = leaf["query_id"].isna().to_numpy()
        queries, ids = leaf["query_id"][~inside].to_numpy(np.int64), leaf["ids"][inside].to_list()
        if not len(queries) or not ids:
            return pd.DataFrame({"query_id": [], "ids": [], "score": []}, dtype=object)
        members = _matrix(leaf["vector"][inside])
        asking = _matrix(leaf["vector"][~inside])
        best = []
        for start in range(0, len(queries), 1000):
            scores = np.round(asking[start : start + 1000] @ members.T, 15)
            top = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            best.append(pd.DataFrame({
                "query_id": np.repeat(queries[start : start + 1000], top.shape[1]),
                "ids": [ids[j] for j in top.ravel()],
                "score": np.take_along_axis(scores, top, axis=1).ravel(),
            }))
        return pd.concat(best)

    found = indexed.unionByName(asked).groupBy("leaf").applyInPandas(rank, "query_id long, ids array<long>, score double")
    # An entry found in several trees keeps one score, which its equal vectors share.
    found = found.groupBy("query_id", "ids").agg(F.max("score").alias("score"))
    found = found.select("query_id", "score", F.explode("ids").alias("id")).where(F.col("id") != F.col("query_id"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id), "score")
    )
