"""Hard negatives against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from priceseries.llm import hard_negatives

VECTORS = "vec_id long, label int, embedding array<float>, row int, id string, bars int"


@settings(max_examples=30, deadline=None)
@given(st.integers(1, 150), st.integers(0, 90), st.integers(1, 150), st.integers(0, 99))
def test_recursive_product_is_exact(m, d, n, seed):
    numbers = np.random.default_rng(seed)
    a, b = numbers.integers(-(2**28), 2**28, (m, d)), numbers.integers(-(2**28), 2**28, (d, n))
    assert (hard_negatives.strassen(a, b) == a @ b).all()


def by_brute_force(rows, is_anchor):
    usable = [
        (i, label, [math.floor(256 * float(np.float32(x))) for x in v])
        for i, label, v in rows
        if None not in (i, label, v) and all(x is not None and abs(x) < 2**20 for x in v)
    ]
    found = []
    for k, (anchor, label, v) in enumerate(usable):
        if not is_anchor(anchor):
            continue
        others = [(-sum(map(int.__mul__, v, w)), i, other) for j, (i, other, w) in enumerate(usable) if j != k]
        for p, positive, _ in sorted(o for o in others if o[2] == label)[:5]:
            hard = sorted((s, i) for s, i, other in others if other != label and 50 * -p <= 100 * -s <= 95 * -p)
            found += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(hard[:3], 1)]
    return sorted(found)


def mined(spark, rows):
    table = spark.createDataFrame([(*row, 1, "x", 2) for row in rows], VECTORS)
    return sorted(map(tuple, hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()))


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_CANDIDATE_ROWS", 37)
    monkeypatch.setattr(hard_negatives, "_HELD_TILES", 1)
    choose = random.Random(3)
    rows = [(i, choose.randrange(4), [choose.randrange(-2, 9) / 8 for _ in range(6)]) for i in range(300)]
    rows += [(i + 300, 1, rows[10][2]) for i in range(60)]  # ties
    rows += [(400, 1, None), (405, None, [1.0] * 6), (410, 1, [None] * 6), (415, 1, [math.nan] * 6), (420, 1, [math.inf] * 6)]
    rows += [(425, 1, [1.0]), (430, 2, []), (435, 1, [1e30] * 6), (None, 1, [1.0] * 6), rows[5], rows[5], (440, 9, [1.0] * 6)]
    got = mined(spark, rows)
    assert got and got == by_brute_force(rows, lambda i: i % 5 == 0)


def test_tables_without_results(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, 1, [1.0]), (1, 2, [1.0])]) == []
