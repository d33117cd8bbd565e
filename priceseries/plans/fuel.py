"""The fuel-price build as one composition of operators.

:class:`FuelBuild` holds the landed inputs and the build settings and exposes
every staging table and dataset as a lazy DataFrame. Nothing runs until an
action; Catalyst sees each dataset as one plan, prunes the columns each scan
needs and pushes filters to the Parquet reader.

Data flow::

    feed rows -> observations -> spot legs -> covered weekly means -> pivot -> spreads
                             \\-> surveys -> weekly means -> week axis -> aligned datasets
    bulletin cells -> prices ----^                  \\-> as-of rates
    spot legs + gasoil -> day axis -> daily legs -> spreads -> 7-day trailing means
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceseries.config import (
    CORE_MARKET,
    DEFAULT_SETTINGS,
    LITRES_PER_GALLON,
    MARGIN_DP,
    PER_LITRE_DP,
    PUBLISHED_CURRENCIES,
    RATE_DP,
    BuildSettings,
)
from priceseries.functions.columns import exact_mean, monday_of, round_half_away
from priceseries.operators import pricing
from priceseries.operators import timeseries as ts
from priceseries.sources import bulletin, catalog, feeds, gasoil, rates
from priceseries.session import fresh_dir
from priceseries.sources.tables import Inputs

LEG_COLUMNS = (
    ("ulsd", pricing.ULSD),
    ("brent", pricing.BRENT),
    ("wti", pricing.WTI),
)


def store_once(df: DataFrame, purpose: str, *partitions: str) -> DataFrame:
    """A table that several branches of a plan read, written to a fresh folder below
    the shared checkpoint folder and read back, so that it is computed once."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


class FuelBuild:
    """All staging tables and datasets of one build, lazily planned."""

    def __init__(
        self, spark: SparkSession, inputs: Inputs, settings: BuildSettings = DEFAULT_SETTINGS, cut_lineage: bool = True
    ):
        self.spark = spark
        self.inputs = inputs
        self.settings = settings
        self.cut_lineage = cut_lineage

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, settings: BuildSettings = DEFAULT_SETTINGS, cut_lineage: bool = True
    ) -> "FuelBuild":
        return cls(spark, Inputs.load(spark, data_dir), settings, cut_lineage)

    def stamped(self, today: _dt.date) -> "FuelBuild":
        """This build with another :attr:`BuildSettings.today`. The tables it has stored
        do not depend on that day, so they are read and not computed again."""
        other = FuelBuild(self.spark, self.inputs, self.settings.with_(today=today), self.cut_lineage)
        for name in ("observations", "bulletin_prices", "week_axis", "day_axis"):
            other.__dict__[name] = getattr(self, name)
        return other

    # ------------------------------------------------------------------ ingest
    @cached_property
    def clean_observations(self) -> DataFrame:
        return feeds.clean_observations(self.inputs.feed_rows, self.settings.start_week)

    @cached_property
    def observations(self) -> DataFrame:
        """Current observations: one row per (series, obs_date).

        Almost every dataset reads them, often along several branches of one
        plan (spot legs, surveys, the week axis), and each branch would
        otherwise scan and resolve the landed rows again. With ``cut_lineage``
        they are resolved once and written as a table in a fresh folder below
        the shared checkpoint folder, one folder per feed so the spot path
        reads only spot observations; a build that writes them as a staging
        table turns this off.
        """
        resolved = feeds.latest_landing(self.clean_observations)
        if not self.cut_lineage:
            return resolved
        return store_once(resolved, "observations", "feed")

    @cached_property
    def spot_raw(self) -> DataFrame:
        """Qualifying spot rows before revisions are resolved (repeats kept),
        kept for the duplicate check."""
        return self.clean_observations.where(F.col("feed") == "spot")

    @cached_property
    def quarantine(self) -> DataFrame:
        return feeds.quarantine_feed_rows(self.inputs.feed_rows)

    @cached_property
    def spot_legs(self) -> DataFrame:
        return catalog.ingest_spot_legs(self.observations, self.inputs.series_catalog)

    @cached_property
    def us_retail_raw(self) -> DataFrame:
        return catalog.ingest_us_retail_raw(self.observations, self.inputs.series_catalog)

    @cached_property
    def regional_raw(self) -> DataFrame:
        return catalog.ingest_regional_raw(self.observations, self.inputs.series_catalog)

    @cached_property
    def bulletin_prices(self) -> DataFrame:
        """Tidy member prices. The week axis, the series and their values all read
        them, so they are stored as observations are."""
        prices = bulletin.ingest_price_bulletin(self.inputs.workbook_cells, self.inputs.members)
        return store_once(prices, "bulletin-prices") if self.cut_lineage else prices

    @cached_property
    def daily_rates(self) -> DataFrame:
        return rates.ingest_exchange_rates(self.inputs.rate_rows)

    @cached_property
    def gasoil_daily(self) -> DataFrame:
        return gasoil.ingest_manual_gasoil(self.inputs.gasoil_rows)

    @cached_property
    def spot_markets(self) -> DataFrame:
        return catalog.spot_markets(self.inputs.series_catalog)

    # -------------------------------------------------------------- week axis
    @cached_property
    def week_axis(self) -> DataFrame:
        """Dense Mondays bounded by the surveys and the build date. Every weekly
        dataset reads them several times, so they are stored as observations are."""
        surveys = (
            self.us_retail_raw.select("week_start")
            .unionByName(self.regional_raw.select("week_start"))
            .unionByName(self.bulletin_prices.select(monday_of("obs_date").alias("week_start")))
        )
        weeks = ts.week_calendar(self.spark, surveys, self.settings.start_week, self.settings.built_on)
        return store_once(weeks, "week-axis") if self.cut_lineage else weeks

    # ---------------------------------------------------------- weekly margins
    @cached_property
    def weekly_legs(self) -> DataFrame:
        """Covered weekly mean per (market, leg, week_start) with n_obs."""
        return ts.covered_weekly_mean(self.spot_legs, ["market", "leg"], "value", self.settings.min_week_obs)

    @cached_property
    def pivot_weekly_legs(self) -> DataFrame:
        """One row per market and axis week, one column per leg."""
        pivoted = ts.pivot_legs(self.weekly_legs, ["market", "week_start"], "leg", "value", LEG_COLUMNS)
        grid = ts.align_to_axis(pivoted, self.week_axis, self.spot_markets, ["market"], "week_start")
        return grid.select("market", "week_start", pricing.ULSD, pricing.BRENT, pricing.WTI)

    @cached_property
    def gasoil_weekly(self) -> DataFrame:
        """Weekly mean of the gasoil leg, no floor: week_start, usd_per_tonne, n_obs."""
        return ts.weekly_mean(self.gasoil_daily, [], "usd_per_tonne", "usd_per_tonne")

    @cached_property
    def weekly_spreads(self) -> DataFrame:
        """Weekly spreads per market and axis week (USD/bbl, unrounded).

        Crude spreads exist for every axis week (NULL when a leg is missing);
        the gasoil spread of the core market only for weeks with gasoil rows.
        The weekly gasoil table has one row per week, so it is broadcast.
        """
        legs = self.pivot_weekly_legs.join(
            F.broadcast(self.gasoil_weekly.select("week_start", F.col("usd_per_tonne").alias(pricing.GASOIL))),
            "week_start",
            "left",
        )
        with_gasoil = pricing.is_core_market() & F.col(pricing.GASOIL).isNotNull()
        return pricing.stack_legs(legs, ["market"], "week_start", with_gasoil, False, "usd_per_bbl")

    @cached_property
    def weekly_points(self) -> DataFrame:
        """Spreads and levels in one long table (unrounded)."""
        legs = self.pivot_weekly_legs
        levels = legs.select(
            "market",
            "week_start",
            F.inline(F.array(*[F.struct(F.lit(k).alias("series_key"), v.alias("usd_per_bbl")) for k, v in pricing.level_columns()])),
        )
        return self.weekly_spreads.unionByName(levels)

    @cached_property
    def weekly_series(self) -> DataFrame:
        """Declared weekly series per market: crude spreads and levels for every
        spot market, plus the gasoil spread of the core market."""
        keys = [k for k in pricing.SPREAD_KEYS if k != "gasoil_brent"] + list(pricing.LEVEL_KEYS)
        base = self.spot_markets.select("market", F.explode(F.array(*[F.lit(k) for k in keys])).alias("series_key"))
        core = self.spot_markets.where(pricing.is_core_market()).select("market", F.lit("gasoil_brent").alias("series_key"))
        return base.unionByName(core)

    @cached_property
    def weekly_margins_unrounded(self) -> DataFrame:
        aligned = ts.align_to_axis(
            self.weekly_points, self.week_axis, self.weekly_series, ["market", "series_key"], "week_start"
        )
        return aligned.select("market", "series_key", "week_start", F.col("usd_per_bbl").alias("value"))

    @cached_property
    def weekly_margins(self) -> DataFrame:
        """Published weekly margins and levels, rounded to 2 decimals."""
        return self.weekly_margins_unrounded.select(
            "market", "series_key", "week_start", round_half_away("value", MARGIN_DP).alias("value")
        )

    # ----------------------------------------------------------- daily margins
    @cached_property
    def day_axis(self) -> DataFrame:
        days = ts.observation_axis([self.spot_legs, self.gasoil_daily], self.settings.start_week)
        return store_once(days, "day-axis") if self.cut_lineage else days

    @cached_property
    def daily_legs(self) -> DataFrame:
        """One row per market and axis day with the day's legs side by side;
        the gasoil price (largest of the day) for the core market only.

        All days of a market go to one task, whose size is bounded by the date
        span, so later steps on a market or its series can work where they are."""
        legs = self.spot_legs.repartition("market")
        pivoted = ts.pivot_legs(legs, ["market", "obs_date"], "leg", "value", LEG_COLUMNS)
        grid = ts.align_to_axis(pivoted, self.day_axis, self.spot_markets, ["market"], "obs_date")
        gas = self.gasoil_daily.groupBy("obs_date").agg(F.max("usd_per_tonne").alias("_g"))
        joined = grid.join(F.broadcast(gas), "obs_date", "left")
        return joined.select(
            "market",
            "obs_date",
            pricing.ULSD,
            pricing.BRENT,
            pricing.WTI,
            F.when(pricing.is_core_market(), F.col("_g")).alias(pricing.GASOIL),
        )

    @cached_property
    def daily_spreads(self) -> DataFrame:
        """Daily spreads per market and axis day (USD/bbl, unrounded, NULL rows kept)."""
        return pricing.stack_legs(self.daily_legs, ["market"], "obs_date", pricing.is_core_market(), False, "usd_per_bbl")

    @cached_property
    def _spreads_by_series(self) -> DataFrame:
        """Daily spreads with all days of a market in one task. Those read from a
        staging table are brought there before anything is computed from them."""
        return self.daily_spreads if self.cut_lineage else self.daily_spreads.repartition("market")

    @cached_property
    def trailing_means(self) -> DataFrame:
        """7-calendar-day trailing mean of each daily spread, key suffix _ma7."""
        tm = ts.trailing_mean(
            self._spreads_by_series, ["market", "series_key"], "usd_per_bbl", "obs_date", 7, self.settings.min_week_obs, "_ma"
        )
        return tm.select(
            "market",
            F.concat(F.col("series_key"), F.lit("_ma7")).alias("series_key"),
            "obs_date",
            F.col("_ma").alias("usd_per_bbl"),
            "n_obs",
        )

    @cached_property
    def range_aggregate(self) -> DataFrame:
        spreads = self._spreads_by_series
        ra = ts.range_aggregate(spreads, spreads, ["market", "series_key"], "obs_date", "usd_per_bbl", 7)
        return ra.withColumnRenamed("mean_value", "mean_usd_per_bbl")

    @cached_property
    def daily_series(self) -> DataFrame:
        spreads = ["ulsd_brent", "ulsd_wti"]
        keys = spreads + [k + "_ma7" for k in spreads] + list(pricing.LEVEL_KEYS)
        base = self.spot_markets.select("market", F.explode(F.array(*[F.lit(k) for k in keys])).alias("series_key"))
        core = self.spot_markets.where(pricing.is_core_market()).select(
            "market", F.explode(F.array(F.lit("gasoil_brent"), F.lit("gasoil_brent_ma7"))).alias("series_key")
        )
        return base.unionByName(core)

    @cached_property
    def daily_margins_unrounded(self) -> DataFrame:
        levels = self.daily_legs.select(
            "market",
            "obs_date",
            F.inline(F.array(*[F.struct(F.lit(k).alias("series_key"), v.alias("usd_per_bbl")) for k, v in pricing.level_columns()])),
        )
        points = (
            self.daily_spreads.unionByName(self.trailing_means.drop("n_obs")).unionByName(levels)
        )
        aligned = ts.align_to_axis(points, self.day_axis, self.daily_series, ["market", "series_key"], "obs_date")
        return aligned.select("market", "series_key", "obs_date", F.col("usd_per_bbl").alias("value"))

    @cached_property
    def daily_margins(self) -> DataFrame:
        return self.daily_margins_unrounded.select(
            "market", "series_key", "obs_date", round_half_away("value", MARGIN_DP).alias("value")
        )

    # ------------------------------------------------------------------ retail
    @cached_property
    def us_weekly(self) -> DataFrame:
        """Nationwide weekly mean per fuel: week_start, fuel, usd_per_gal, n_obs."""
        return ts.weekly_mean(self.us_retail_raw, ["fuel"], "usd_per_gal", "usd_per_gal")

    @cached_property
    def eu_weekly(self) -> DataFrame:
        """Bulletin weekly mean per (week_start, cc, fuel, tax), all rows and
        editions counted."""
        return ts.weekly_mean(self.bulletin_prices, ["cc", "fuel", "tax"], "eur_per_l", "value")

    @cached_property
    def harmonised_retail(self) -> DataFrame:
        return pricing.harmonise_retail(self.eu_weekly, self.us_weekly)

    @cached_property
    def observed_retail_series(self) -> DataFrame:
        return self.harmonised_retail.groupBy("cc", "fuel", "tax", "currency", "region").agg(
            F.countDistinct("week_start").alias("n_weeks")
        )

    @cached_property
    def retail_labels(self) -> DataFrame:
        """Label and focus flag per country: members, plus the United States."""
        members = self.inputs.members.select("cc", F.col("name_en").alias("label"), F.col("is_focus").alias("focus"))
        us = self.spark.createDataFrame([("US", "United States", False)], "cc string, label string, focus boolean")
        return members.unionByName(us)

    @cached_property
    def retail_prices_unrounded(self) -> DataFrame:
        series = self.observed_retail_series.select("cc", "fuel", "tax", "currency", "region")
        points = self.harmonised_retail.select("cc", "fuel", "tax", "week_start", "value")
        aligned = ts.align_to_axis(points, self.week_axis, series, ["cc", "fuel", "tax"], "week_start")
        aligned = aligned.join(series, ["cc", "fuel", "tax"], "inner")
        labelled = aligned.join(F.broadcast(self.retail_labels), "cc", "left")
        return labelled.select(
            "cc",
            "fuel",
            "tax",
            "week_start",
            F.coalesce(F.col("label"), F.lit("United States")).alias("label"),
            "region",
            F.coalesce(F.col("focus"), F.lit(False)).alias("focus"),
            "currency",
            "value",
        )

    @cached_property
    def retail_prices(self) -> DataFrame:
        return self.retail_prices_unrounded.withColumn("value", round_half_away("value", PER_LITRE_DP))

    # -------------------------------------------------------------------- fx
    @cached_property
    def asof_rates(self) -> DataFrame:
        """Per currency and axis Monday the latest rate on or before it:
        currency, week_start, per_eur (unrounded), rate_date."""
        currencies = self.daily_rates.select("currency").distinct()
        left = currencies.crossJoin(F.broadcast(self.week_axis))
        return ts.asof_join(
            left,
            self.daily_rates,
            ["currency"],
            "week_start",
            "rate_date",
            ["per_eur"],
            right_bucket=ts.monday_on_or_after,
        ).select("currency", "week_start", "per_eur", "rate_date")

    @cached_property
    def exchange_rates_weekly(self) -> DataFrame:
        r = self.asof_rates.where(F.col("currency").isin(*PUBLISHED_CURRENCIES))
        return r.select("week_start", "currency", round_half_away("per_eur", RATE_DP).alias("per_eur"), "rate_date")

    # -------------------------------------------------------------- regional
    @cached_property
    def regional_weekly(self) -> DataFrame:
        """Weekly mean per area series (no floor): series, week_start, mean_usd_per_gal, n_obs."""
        return ts.weekly_mean(self.regional_raw, ["series"], "usd_per_gal", "mean_usd_per_gal")

    @cached_property
    def survey_weekly_mean(self) -> DataFrame:
        """Weekly mean per survey series, nationwide and areas together."""
        raw = self.us_retail_raw.select("series", "obs_date", "usd_per_gal").unionByName(
            self.regional_raw.select("series", "obs_date", "usd_per_gal")
        )
        return ts.weekly_mean(raw, ["series"], "usd_per_gal", "mean_usd_per_gal")

    @cached_property
    def regional_prices_unrounded(self) -> DataFrame:
        """Area prices per (code, fuel) on the week axis in USD per litre."""
        weekly = self.regional_raw.groupBy("fuel", "code", monday_of("obs_date").alias("week_start")).agg(
            exact_mean("usd_per_gal").alias("_m")
        )
        points = weekly.select("fuel", "code", "week_start", (F.col("_m") / F.lit(LITRES_PER_GALLON)).alias("value"))
        series = self.regional_raw.groupBy("fuel", "code").agg(F.min("label").alias("label"), F.min("geo").alias("geo"))
        aligned = ts.align_to_axis(points, self.week_axis, series.select("fuel", "code"), ["fuel", "code"], "week_start")
        return aligned.join(series, ["fuel", "code"], "inner").select(
            "code", "fuel", "week_start", "label", "geo", F.lit("USD").alias("currency"), "value"
        )

    @cached_property
    def regional_prices(self) -> DataFrame:
        return self.regional_prices_unrounded.withColumn("value", round_half_away("value", PER_LITRE_DP))

    @cached_property
    def national_per_litre(self) -> DataFrame:
        """Nationwide weekly mean per fuel in USD per litre: week_start, fuel, national."""
        return self.us_weekly.select("week_start", "fuel", (F.col("usd_per_gal") / F.lit(LITRES_PER_GALLON)).alias("national"))


def load(spark: SparkSession, data_dir: str, settings: BuildSettings = DEFAULT_SETTINGS) -> FuelBuild:
    return FuelBuild.load(spark, data_dir, settings)


__all__ = ["FuelBuild", "load", "CORE_MARKET"]
