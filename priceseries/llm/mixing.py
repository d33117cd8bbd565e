"""Mixing sources to target weights by capped water-filling.

Sources share the corpus in proportion to their weights, but none may be
repeated more than ``max_epochs`` times. Sources whose share would exceed that
are clamped and their excess goes to the others by weight, until no source is
above its cap. A source is then read whole as often as its target allows, and
a seeded choice of its documents once more for the fraction that remains.

Defined cases: a null source is a source of its own, ordered last; documents
without words have size 0 and are taken as 0 words; repeated rows count as rows
of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices of the seeded order. Running sums are taken inside a slice and over
# slice totals, so a source of any size is never summed by one task.
_SLICE_BITS = 12


def source_targets(totals: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """``totals`` (key, source, source_size; one row per source) with ``target``.

    Sources take the weights in turn, by code point of their names. Raising a
    common water level, sources fill up in the order of cap / weight; the level
    is final at the first source that does not fill up.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("fills_at", "key")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = (
        totals.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("cap", F.col("source_size") * max_epochs)
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("filled", F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("open_weight", F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
    )
    level = (F.col("total") - F.coalesce("filled", F.lit(0))) / F.col("open_weight")
    final = F.min_by("level", F.when(F.col("level") <= F.col("fills_at"), F.col("fills_at"))).over(everything)
    target = F.least(F.col("cap").cast("double"), F.col("final") * F.col("weight"))
    return (
        ranked.withColumn("level", level)
        .withColumn("final", final)
        .select("key", "source_size", F.coalesce(target, F.col("cap").cast("double")).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    source: str = "source",
    id: str = "doc_id",
    weights: tuple[int, ...] = (1, 2, 3),
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """One row per document: ``doc`` (the input row as a struct), ``size``,
    ``source_size``, ``target``, ``whole`` (full repetitions) and ``part``
    (words of one more repetition: all, none or, for one document of a
    source, the words that bring the source to its target)."""
    order = F.xxhash64(F.lit(seed), F.col(id).cast("string"), size)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(source).alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("key"),
        size.alias("size"),
        order.alias("order"),
        F.shiftrightunsigned(order, 64 - _SLICE_BITS).alias("slice"),
    )
    slices = rows.groupBy("key", "slice").agg(F.first("source").alias("source"), F.sum("size").alias("slice_size"))
    totals = slices.groupBy("key").agg(F.first("source").alias("source"), F.sum("slice_size").alias("source_size"))
    targets = source_targets(totals, weights, max_epochs)
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        slices.select("key", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slice_start"))
        .join(targets, "key")
    )
    before = Window.partitionBy("key", "slice").orderBy("order", "doc." + id).rowsBetween(Window.unboundedPreceding, -1)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    rest = F.round("target").cast("long") - F.col("whole") * F.col("source_size")
    start = F.col("slice_start") + F.coalesce(F.sum("size").over(before), F.lit(0))
    return (
        rows.drop("source")
        .join(starts, ["key", "slice"])
        .withColumn("whole", whole)
        .withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), rest - start)).cast("long"))
        .select("doc", "size", "source_size", "target", "whole", "part")
    )


def repeat_documents(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it,
    the last repetition cut after its ``part`` words where it is not whole."""
    columns = mixed.schema["doc"].dataType.names
    whole_part = F.col("part") >= F.col("size")
    # Pieces of white space followed by a word; joined again they are the text's beginning.
    pieces = F.split(F.col("doc")[text], r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.array_join(F.slice(pieces, F.lit(1), F.col("part").cast("int")), "")
    copies = F.col("whole") + F.when(F.col("part") > 0, 1).otherwise(0)
    repeated = mixed.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
    partial = (F.col("copy") > F.col("whole")) & ~whole_part
    return repeated.select(
        *[(F.when(partial, cut).otherwise(F.col("doc")[c]) if c == text else F.col("doc")[c]).alias(c) for c in columns]
    )
