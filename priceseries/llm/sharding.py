"""Documents dealt into shards by a permutation that can be computed either way.

A Feistel network permutes the numbers of all rows: it splits a number into two
digits, whose bases multiply to hardly more than the number of rows, and adds to
each digit in turn a hash of the other. A result outside the rows is permuted
again until it lies inside (cycle walking). The place that a row gets so names
its shard and slot, and the inverse names the row that stands in any slot, without
a table of either. The same rows, seed and number of shards give the same shards
on any cluster.

Shards differ by one row at most, and slots count from 0 without gaps.

Defined cases: rows equal in all ordering columns are numbered in the order of the
input, null ids come first, every repeated row has a slot of its own, and an empty
table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceseries.llm.common import numbered

ROUNDS = 8
# Up to 4,096 rows fewer numbers than this lie outside the rows. With more rows a
# cycle that stays outside for so long has a chance below 1e-100.
_WALK = 64


@dataclass(frozen=True)
class Permutation:
    """A seeded permutation of the numbers below ``rows``, as column expressions."""

    rows: int
    seed: int = 0

    def place_of(self, number: Column) -> Column:
        """Where row ``number`` goes."""
        return self._walk(number, list(range(ROUNDS)), 1)

    def number_at(self, place: Column) -> Column:
        """The row that goes to ``place``."""
        return self._walk(place, list(reversed(range(ROUNDS))), -1)

    def _walk(self, number: Column, rounds: list[int], sign: int) -> Column:
        step = self._permuted(number, rounds, sign)
        further = F.reduce(
            F.sequence(F.lit(1), F.lit(_WALK)), step, lambda x, _: F.when(x < self.rows, x).otherwise(self._permuted(x, rounds, sign))
        )
        return F.when(step < self.rows, step).otherwise(further)

    def _permuted(self, number: Column, rounds: list[int], sign: int) -> Column:
        high = isqrt(max(self.rows, 1) - 1) + 1
        low = -(-max(self.rows, 1) // high)

        def turn(digits: Column, k: Column) -> Column:
            first = k % 2 == 0
            noise = F.xxhash64(F.when(first, digits["low"]).otherwise(digits["high"]), k, F.lit(self.seed))
            return F.struct(
                F.when(first, F.pmod(digits["high"] + sign * F.pmod(noise, F.lit(high)), F.lit(high))).otherwise(digits["high"]).alias("high"),
                F.when(first, digits["low"]).otherwise(F.pmod(digits["low"] + sign * F.pmod(noise, F.lit(low)), F.lit(low))).alias("low"),
            )

        digits = F.struct(F.floor(number / low).alias("high"), (number % low).alias("low"))
        return F.reduce(F.array(*map(F.lit, rounds)), digits, turn, lambda d: d["high"] * low + d["low"])


def shard_rows(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Every row as ``doc`` with its ``number`` in the order of the given columns,
    ``shard`` (from 0) and ``slot``."""
    ordered = numbered(rows, [F.col(c) for c in order])
    place = Permutation(ordered.count(), seed).place_of(F.col("number"))
    return ordered.select("doc", "number", place.alias("place")).select(
        "doc", "number", (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder for each shard, whose files hold the documents in slot order."""
    parts = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    parts.select("shard", "slot", "doc.*").write.partitionBy("shard").parquet(path)
