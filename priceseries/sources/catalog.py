"""The declared series catalogue and the typed observation tables built on it.

Catalogue joins are plain equi-joins on the exact series id. The catalogue
grows with the number of markets and areas, so no broadcast is forced: the
planner and adaptive execution broadcast it when its measured size allows,
and fall back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceseries.config import SPOT_LEGS
from priceseries.functions.columns import monday_of


def spot_catalog(series_catalog: DataFrame) -> DataFrame:
    """Declared spot series: (series, market, leg)."""
    return series_catalog.where((F.col("feed") == "spot") & F.col("leg").isin(*SPOT_LEGS)).select(
        "series", F.col("code").alias("market"), "leg"
    )


def spot_markets(series_catalog: DataFrame) -> DataFrame:
    """Markets with at least one declared spot leg."""
    return spot_catalog(series_catalog).select("market").distinct()


def national_catalog(series_catalog: DataFrame) -> DataFrame:
    """The nationwide survey series: (series, fuel)."""
    return series_catalog.where(F.col("geo") == "national").select("series", F.col("leg").alias("fuel"))


def area_catalog(series_catalog: DataFrame) -> DataFrame:
    """Declared US area series (states and districts)."""
    return series_catalog.where(F.col("geo").isin("state", "padd")).select(
        "series", "code", "label", "geo", F.col("leg").alias("fuel")
    )


def ingest_spot_legs(observations: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Daily spot observations of declared spot series.

    Columns: market, leg, series, obs_date, value (ULSD per gallon, crude per
    barrel, unconverted).
    """
    spot = observations.where(F.col("feed") == "spot").select("series", "obs_date", "value")
    return spot.join(spot_catalog(series_catalog), "series", "inner").select(
        "market", "leg", "series", "obs_date", "value"
    )


def ingest_us_retail_raw(observations: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Nationwide survey rows per date, with fuel and ISO week; rows of one
    week are not merged here."""
    return observations.select("series", "obs_date", "value").join(
        national_catalog(series_catalog), "series", "inner"
    ).select(
        "series",
        "fuel",
        "obs_date",
        monday_of("obs_date").alias("week_start"),
        F.col("value").alias("usd_per_gal"),
    )


def ingest_regional_raw(observations: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """US area survey rows of declared state and district series."""
    return observations.select("series", "obs_date", "value").join(
        area_catalog(series_catalog), "series", "inner"
    ).select(
        "series",
        "code",
        "label",
        "geo",
        "fuel",
        "obs_date",
        monday_of("obs_date").alias("week_start"),
        F.col("value").alias("usd_per_gal"),
    )
