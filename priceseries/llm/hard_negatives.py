"""Hard negatives for contrastive training, from exact products of whole tiles.

Vectors are rounded down to multiples of ``1 / scale`` and packed into tiles of whole
numbers. Every tile of anchors meets every tile of candidates, and Strassen's
recursion multiplies them: seven products of quarter tiles in place of eight, with
zeros added to uneven sides. All sums are 64-bit integers, so scores are exact
whatever the order of the work.

A first pass over the tiles keeps the best rows of the same label for each anchor. A
second one keeps, for each of these positives, the best rows of other labels whose
score lies in a window below the positive's. What a tile contributes is a short heap
for each anchor; heaps merge in any order, so a task holds a few of them and never an
anchor's candidates.

Defined cases: rows with a null id, a null label, a null vector or a component that is
null or not finite take no part, and neither do vectors longer than 2**28 / scale,
whose scores might exceed 64 bits. A shorter vector counts as filled up with zeros.
Repeated rows are rows of their own, as anchors and as candidates. Equal scores go by
the smaller id. An anchor without a positive, and a positive without a row in its
window, have no result; neither has an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceseries.llm.common import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# The window of a negative's score, in hundredths of the positive's.
WINDOW = (50, 95)

_ANCHOR_ROWS = 512
_CANDIDATE_ROWS = 1024
# Sides up to which tiles are multiplied directly.
_DIRECT = 32
# Anchor tiles whose heaps a task holds before it hands them on.
_HELD_TILES = 64
_NONE = np.int64(-(1 << 62))


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two integer matrices."""
    (m, d), n = a.shape, b.shape[1]
    if min(m, d, n) <= _DIRECT:
        return a @ b
    a = np.pad(a, ((0, m % 2), (0, d % 2)))
    b = np.pad(b, ((0, d % 2), (0, n % 2)))
    (top, left), right = (s // 2 for s in a.shape), b.shape[1] // 2
    a11, a12, a21, a22 = a[:top, :left], a[:top, left:], a[top:, :left], a[top:, left:]
    b11, b12, b21, b22 = b[:left, :right], b[:left, right:], b[left:, :right], b[left:, right:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def best_of_tile(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row and their ids, which ascend by column.
    ``scores`` is used up."""
    found = np.full((len(scores), k), _NONE)
    named = np.zeros((len(scores), k), np.int64)
    rows = np.arange(len(scores))
    for j in range(min(k, len(ids))):
        at = scores.argmax(axis=1)  # the first of equal ones
        found[:, j], named[:, j] = scores[rows, at], ids[at]
        scores[rows, at] = _NONE
    return found, named


def merge_heaps(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The best of two heaps of equal size for each row: scores and ids."""
    k = one[0].shape[1]
    scores, ids = (np.concatenate(pair, axis=1) for pair in zip(one, other))
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _numbers(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.int64)


def _tiles(rows: DataFrame, size: int, scale: int, positives: int) -> DataFrame:
    """``rows`` (row, id, label, vector, bars) packed into tiles whose ids ascend.
    ``bars`` are the scores of an anchor's positives."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), size):
                tile = batch.iloc[start : start + size].sort_values("id")
                data = np.zeros((len(tile), max(map(len, tile["vector"]))), np.int32)
                bars = np.full((len(tile), positives), _NONE)
                for k, (vector, scores) in enumerate(zip(tile["vector"], tile["bars"])):
                    data[k, : len(vector)] = np.floor(scale * np.asarray(vector, np.float64))
                    bars[k, : len(scores)] = scores
                columns = {f"{c}s": [tile[c].to_numpy(np.int64).tobytes()] for c in ("row", "id", "label")}
                yield pd.DataFrame({**columns, "data": [data.tobytes()], "bars": [bars.tobytes()]})

    rows = rows.select("row", "id", "label", "vector", "bars")
    return rows.mapInPandas(pack, "rows binary, ids binary, labels binary, data binary, bars binary")


def _tile_scores(anchors: bytes, m: int, candidates: bytes, n: int) -> np.ndarray:
    a, b = (np.frombuffer(data, np.int32).reshape(rows, -1).astype(np.int64) for data, rows in ((anchors, m), (candidates, n)))
    width = max(a.shape[1], b.shape[1])
    return strassen(np.pad(a, ((0, 0), (0, width - a.shape[1]))), np.pad(b, ((0, 0), (0, width - b.shape[1]))).T)


def _search(anchors: DataFrame, candidates: DataFrame, positives: int, k: int, window: tuple[int, int] | None) -> DataFrame:
    """Heaps of the best ``k`` candidates of each anchor (row, place, score, id): of
    its own label, or with a ``window`` of other labels for each positive (place)."""

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}

        def handed_on() -> Iterator[pd.DataFrame]:
            for rows, (scores, ids) in held.items():
                rows = _numbers(rows)
                places = len(scores) // len(rows)
                heap, entry = np.nonzero(scores > _NONE)
                yield pd.DataFrame({
                    "row": rows[heap // places], "place": heap % places, "score": scores[heap, entry], "id": ids[heap, entry],
                })
            held.clear()

        for batch in batches:
            for pair in batch.itertuples(index=False):
                rows, others, ids = _numbers(pair.rows), _numbers(pair.other_rows), _numbers(pair.other_ids)
                scores = _tile_scores(pair.data, len(rows), pair.other_data, len(others))
                same = _numbers(pair.labels)[:, None] == _numbers(pair.other_labels)
                if window is None:
                    heaps = best_of_tile(np.where(same & (rows[:, None] != others), scores, _NONE), ids, k)
                else:
                    bars = _numbers(pair.bars).reshape(len(rows), positives)
                    low = np.where(bars > _NONE, -(-window[0] * bars // 100), 1)
                    high = np.where(bars > _NONE, window[1] * bars // 100, 0)
                    scores[same] = _NONE
                    best = [
                        best_of_tile(np.where((scores >= low[:, j, None]) & (scores <= high[:, j, None]), scores, _NONE), ids, k)
                        for j in range(positives)
                    ]
                    heaps = tuple(np.stack(part, axis=1).reshape(-1, k) for part in zip(*best))
                held[pair.rows] = merge_heaps(held[pair.rows], heaps) if pair.rows in held else heaps
                if len(held) > _HELD_TILES:
                    yield from handed_on()
        yield from handed_on()

    # Tiles, not rows, are paired: every anchor has to meet every candidate.
    pairs = anchors.crossJoin(candidates.select(*[F.col(c).alias(f"other_{c}") for c in ("rows", "ids", "labels", "data")]))
    found = pairs.mapInPandas(meet, "row long, place int, score long, id long")
    best_first = Window.partitionBy("row", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    scale: int = SCALE,
) -> DataFrame:
    """For every row that ``anchors`` marks and each of its best rows of the same label,
    the best rows of other labels in the window: ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``."""
    squares = F.reduce(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = vectors.where(F.col(id).isNotNull() & F.col(label).isNotNull() & (squares < (2**28 / scale) ** 2))
    rows = stored(
        rows.select(
            F.monotonically_increasing_id().alias("row"), F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
            F.col(vector).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"), F.array().cast("array<long>").alias("bars"),
        ),
        "vectors",
    )
    spark = vectors.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    candidates = stored(_tiles(rows, _CANDIDATE_ROWS, scale, positives), "candidate-tiles").repartition(tasks)
    chosen = rows.where("anchor")
    full = -(-chosen.count() // _ANCHOR_ROWS) or 1

    def anchor_tiles(of: DataFrame) -> DataFrame:
        return stored(_tiles(of.repartition(full, "row"), _ANCHOR_ROWS, scale, positives), "anchor-tiles")

    best = stored(_search(anchor_tiles(chosen), candidates, positives, positives, None), "positives")
    bars = best.groupBy("row").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("bars"))
    found = _search(anchor_tiles(chosen.drop("bars").join(bars, "row")), candidates, positives, negatives, window)
    named = best.select("row", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(named, ["row", "place"]).join(chosen.select("row", F.col("id").alias("anchor_id")), "row").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
