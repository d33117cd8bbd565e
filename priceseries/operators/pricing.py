"""Refining margins, unit-aware levels, currency conversion and the
harmonised retail table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceseries.config import CORE_MARKET, LITRES_PER_GALLON
from priceseries.functions.units import per_barrel_from_gallon, per_barrel_from_tonne

# Spread keys in their declared order, and the level keys published beside them.
SPREAD_KEYS = ("ulsd_brent", "ulsd_wti", "gasoil_brent")
LEVEL_KEYS = ("brent", "wti", "ulsd")

# Leg columns of a pivoted legs table.
ULSD = "ulsd_usd_per_gal"
BRENT = "brent_usd_per_bbl"
WTI = "wti_usd_per_bbl"
GASOIL = "gasoil_usd_per_tonne"


def _pair(key: str, value: Column) -> Column:
    return F.struct(F.lit(key).alias("series_key"), value.cast("double").alias("v"))


def crude_spread_columns() -> list[tuple[str, Column]]:
    """ULSD against each crude, in USD per barrel; a NULL leg gives NULL."""
    return [
        ("ulsd_brent", per_barrel_from_gallon(F.col(ULSD)) - F.col(BRENT)),
        ("ulsd_wti", per_barrel_from_gallon(F.col(ULSD)) - F.col(WTI)),
    ]


def gasoil_spread_column() -> Column:
    """Gasoil (per tonne, 7.45 barrels a tonne) against Brent, USD per barrel."""
    return per_barrel_from_tonne(F.col(GASOIL)) - F.col(BRENT)


def level_columns() -> list[tuple[str, Column]]:
    return [("brent", F.col(BRENT)), ("wti", F.col(WTI)), ("ulsd", F.col(ULSD))]


def stack_legs(legs: DataFrame, keys, date_col: str, with_gasoil, with_levels: bool, out: str) -> DataFrame:
    """Long-form series rows from one pivoted legs row, in a single pass.

    Every row of ``legs`` yields the crude spreads, the gasoil spread where
    ``with_gasoil`` (a boolean Column) holds, and the levels when asked. All
    series come from one ``inline`` over an array of structs, so the legs are
    scanned once.
    """
    keys = list(keys)
    base = [_pair(k, v) for k, v in crude_spread_columns()]
    if with_levels:
        base += [_pair(k, v) for k, v in level_columns()]
    gasoil = F.array(_pair("gasoil_brent", gasoil_spread_column()))
    empty = F.array().cast("array<struct<series_key:string,v:double>>")
    items = F.concat(F.array(*base), F.when(with_gasoil, gasoil).otherwise(empty))
    return legs.select(*keys, date_col, F.inline(items)).withColumnRenamed("v", out)


def stack_crude_spreads(legs: DataFrame, columns, out: str) -> DataFrame:
    """One row per crude spread of every pivoted legs row, with the given columns."""
    pairs = F.array(*[_pair(k, v) for k, v in crude_spread_columns()])
    return legs.select(*columns, F.inline(pairs)).withColumnRenamed("v", out)


def is_core_market(market: str = "market") -> Column:
    return F.col(market) == F.lit(CORE_MARKET)


def convert_currency(prices: DataFrame, rates: DataFrame, target: str, value: str = "value") -> DataFrame:
    """Convert ``value`` (in column ``currency``) into ``target`` through EUR at
    the same week's rates: ``value / rate[currency] * rate[target]``, with
    rate(EUR) = 1. See :func:`convert_to_targets`."""
    return convert_to_targets(prices, rates, [target], value)


def convert_to_targets(prices: DataFrame, rates: DataFrame, targets, value: str = "value") -> DataFrame:
    """Every price row once per target currency, converted through EUR at the
    same week's rates; adds column ``target``.

    ``rates`` holds (week_start, currency, per_eur). The same currency is the
    identity; a missing rate or an unknown currency gives NULL. The targets
    are a short literal list, so the prices are read once and fanned out;
    rates are bounded by weeks times currencies and are joined on
    (week_start, currency), two equi-joins the planner may broadcast.
    """
    spark = prices.sparkSession
    wanted = spark.createDataFrame([(t,) for t in targets], "target string")
    r = rates.select("week_start", "currency", "per_eur")
    src = r.select(
        F.col("week_start").alias("_src_week"), F.col("currency").alias("_src"), F.col("per_eur").alias("_src_rate")
    )
    tgt = r.select(F.col("week_start").alias("_tgt_week"), F.col("currency").alias("_tgt"), F.col("per_eur").alias("_tgt_rate"))
    fanned = prices.crossJoin(F.broadcast(wanted))
    joined = fanned.join(
        src, (F.col("week_start") == F.col("_src_week")) & (F.col("currency") == F.col("_src")), "left"
    ).join(tgt, (F.col("week_start") == F.col("_tgt_week")) & (F.col("target") == F.col("_tgt")), "left")
    src_rate = F.when(F.col("currency") == "EUR", F.lit(1.0)).otherwise(F.col("_src_rate"))
    tgt_rate = F.when(F.col("target") == "EUR", F.lit(1.0)).otherwise(F.col("_tgt_rate"))
    converted = F.when(F.col("currency") == F.col("target"), F.col(value)).otherwise(
        F.try_divide(F.col(value), src_rate) * tgt_rate
    )
    return joined.withColumn(value, converted).drop("_src_week", "_src", "_src_rate", "_tgt_week", "_tgt", "_tgt_rate")


def harmonise_retail(eu_weekly: DataFrame, us_weekly: DataFrame) -> DataFrame:
    """European weekly means (EUR per litre) with US nationwide weekly means
    converted to USD per litre and tagged cc 'US', tax 'with'.

    ``eu_weekly``: week_start, cc, fuel, tax, value.
    ``us_weekly``: week_start, fuel, usd_per_gal.
    Columns: week_start, cc, fuel, tax, value, currency, region.
    """
    eu = eu_weekly.select(
        "week_start", "cc", "fuel", "tax", "value", F.lit("EUR").alias("currency"), F.lit("EU").alias("region")
    )
    us = us_weekly.select(
        "week_start",
        F.lit("US").alias("cc"),
        "fuel",
        F.lit("with").alias("tax"),
        (F.col("usd_per_gal") / F.lit(LITRES_PER_GALLON)).alias("value"),
        F.lit("USD").alias("currency"),
        F.lit("US").alias("region"),
    )
    return eu.unionByName(us)
