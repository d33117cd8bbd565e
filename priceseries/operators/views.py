"""Analytical views over the published datasets: thresholds, selections,
coverage, staleness, rankings and comparisons.

Each view takes the dataset it reads as a DataFrame and returns a DataFrame;
toggles of an interactive chart become plain arguments.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceseries.config import DEFAULT_THRESHOLD, MARGIN_DP, SURVEY_FUELS
from priceseries.functions.columns import round_half_away
from priceseries.operators.pricing import SPREAD_KEYS

TAX_TREATMENTS = ("with", "wo")


def classify_threshold(margins: DataFrame, threshold: float = DEFAULT_THRESHOLD, spread_keys=SPREAD_KEYS) -> DataFrame:
    """Each spread value against a breakeven: diff = value - threshold, side
    'above', 'below', 'at' (|diff| rounds to 0.00) or 'none' (no value)."""
    diff = F.col("value") - F.lit(float(threshold))
    side = (
        F.when(F.col("value").isNull(), F.lit("none"))
        .when(round_half_away(F.abs(diff), MARGIN_DP) == 0, F.lit("at"))
        .when(diff > 0, F.lit("above"))
        .otherwise(F.lit("below"))
    )
    return margins.where(F.col("series_key").isin(*spread_keys)).select(
        "market", "series_key", "week_start", diff.alias("diff"), side.alias("side")
    )


def select_series_fallback(margins: DataFrame, wanted: str, spread_keys=SPREAD_KEYS) -> DataFrame:
    """Per market, the wanted spread if the market has rows for it, else its
    first spread in declared order. Columns: market, chosen, fell_back."""
    order = F.array_position(F.array(*[F.lit(k) for k in spread_keys]), F.col("series_key"))
    have = margins.where(F.col("series_key").isin(*spread_keys)).select("market", "series_key").distinct()
    ranked = have.select(
        "market", "series_key", F.struct((F.col("series_key") != F.lit(wanted)).alias("miss"), order.alias("ord")).alias("rank")
    )
    chosen = ranked.groupBy("market").agg(F.min_by("series_key", "rank").alias("chosen"))
    return chosen.select("market", "chosen", (F.col("chosen") != F.lit(wanted)).alias("fell_back"))


def omitted_members(observed: DataFrame, labels: DataFrame, fuels=SURVEY_FUELS, taxes=TAX_TREATMENTS) -> DataFrame:
    """For each (fuel, tax) slice, the countries present in some observed series
    but absent from the slice. ``labels``: cc, label."""
    present = observed.select("cc").distinct()
    spark = observed.sparkSession
    slices = spark.createDataFrame([(f, t) for f in fuels for t in taxes], "fuel string, tax string")
    grid = F.broadcast(slices).crossJoin(present)
    missing = grid.join(observed.select("cc", "fuel", "tax").distinct(), ["cc", "fuel", "tax"], "left_anti")
    return missing.join(F.broadcast(labels.select("cc", "label")), "cc", "left").select(
        "fuel", "tax", "cc", F.coalesce("label", F.when(F.col("cc") == "US", F.lit("United States"))).alias("label")
    )


def coverage_span(prices: DataFrame, groups=("fuel", "tax"), date_col: str = "week_start") -> DataFrame:
    """First and last date with any non-NULL value per group, and whether the
    group has data at all (not the ends of the axis)."""
    has = F.col("value").isNotNull()
    return prices.groupBy(*groups).agg(
        F.min(F.when(has, F.col(date_col))).alias("first_week"),
        F.max(F.when(has, F.col(date_col))).alias("last_week"),
        (F.count("value") > 0).alias("has_data"),
    )


def observation_lag(margins: DataFrame, generated: _dt.date, spread_keys=SPREAD_KEYS) -> DataFrame:
    """Per market, the last week with a non-NULL spread and the days from it
    to ``generated`` (both NULL when there is none)."""
    spreads = margins.where(F.col("series_key").isin(*spread_keys))
    last = spreads.groupBy("market").agg(F.max(F.when(F.col("value").isNotNull(), F.col("week_start"))).alias("last_week"))
    return last.select("market", "last_week", F.datediff(F.lit(generated), F.col("last_week")).cast("int").alias("lag_days"))


def latest_value(prices: DataFrame, keys=("cc", "fuel", "tax"), date_col: str = "week_start") -> DataFrame:
    """Each series' own last non-NULL value; series without one drop out."""
    latest = (
        prices.where(F.col("value").isNotNull())
        .groupBy(*keys)
        .agg(F.max_by(F.struct(F.col(date_col).alias("d"), F.col("value").alias("v")), F.col(date_col)).alias("_l"))
    )
    return latest.select(*keys, F.col("_l.d").alias(date_col), F.col("_l.v").alias("value"))


def geography_level(area_series: DataFrame) -> DataFrame:
    """Per fuel: 'state' when every area series is a state, else 'padd'.
    ``area_series``: series, fuel, geo (one row per series)."""
    return area_series.groupBy("fuel").agg(
        F.when(F.bool_and(F.col("geo") == "state"), F.lit("state")).otherwise(F.lit("padd")).alias("level"),
        F.count(F.lit(1)).alias("n_series"),
    )


def extremes(latest: DataFrame, groups=("fuel", "tax"), k: int = 2, focus_cc: str = "SE", us_cc: str = "US") -> DataFrame:
    """The k highest and k lowest countries per group, plus the focus country
    and the USA when present. Rank 1 is the highest; ties by cc ascending.
    Reason precedence: top, bottom, focus, us. Groups are slices of a few
    dozen countries, so a per-group window is small."""
    groups = list(groups)
    w = Window.partitionBy(*groups).orderBy(F.col("value_eur").desc(), F.col("cc").asc())
    ranked = latest.select(
        *groups, "cc", "value_eur", F.row_number().over(w).alias("rnk"), F.count(F.lit(1)).over(Window.partitionBy(*groups)).alias("_n")
    )
    reason = (
        F.when(F.col("rnk") <= k, F.lit("top"))
        .when(F.col("rnk") > F.col("_n") - k, F.lit("bottom"))
        .when(F.col("cc") == focus_cc, F.lit("focus"))
        .when(F.col("cc") == us_cc, F.lit("us"))
    )
    return ranked.select(*groups, "cc", "value_eur", F.col("rnk").cast("int").alias("rnk"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def last_axis_points(axis: DataFrame, n: int = 120, date_col: str = "obs_date") -> DataFrame:
    """The ``n`` latest axis dates, rank 1 the latest. A top-n over an axis
    keeps only n rows per task before the final merge."""
    w = Window.orderBy(F.col(date_col).desc())
    top = axis.orderBy(F.col(date_col).desc()).limit(n)
    return top.select(date_col, F.row_number().over(w).cast("int").alias("rank_from_end"))


def order_series(observed: DataFrame, keys=("cc", "fuel", "tax")) -> DataFrame:
    """Publication order: 1-based position by the keys ascending (byte order)."""
    w = Window.orderBy(*keys)
    return observed.select(*keys).distinct().select(*keys, F.row_number().over(w).cast("int").alias("ord"))
