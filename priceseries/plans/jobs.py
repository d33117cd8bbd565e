"""Every job of the library as a function of (spark, data_dir).

``data_dir`` is a folder of landed inputs (see :mod:`priceseries.sources.tables`).
Each function returns a lazy DataFrame; nothing is collected to the driver.
The default :class:`~priceseries.config.BuildSettings` apply: axis from
2022-01-03, build date 2026-08-19, coverage floor 3, strict build.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceseries.config import (
    CONVERSION_TARGETS,
    CORE_MARKET,
    DEFAULT_SETTINGS,
    DEFAULT_THRESHOLD,
    MARGIN_DP,
    PUBLISHED_CURRENCIES,
    BuildSettings,
)
from priceseries.functions.columns import round_half_away
from priceseries.functions import units
from priceseries.operators import checks, history, pricing, publish, views
from priceseries.operators import timeseries as ts
from priceseries.plans import build, documents, quality
from priceseries.plans.fuel import LEG_COLUMNS, FuelBuild
from priceseries.sources import bulletin, catalog, feeds
from priceseries.session import fresh_dir
from priceseries.sources.tables import read_table


def _build(spark: SparkSession, data_dir: str, settings: BuildSettings = DEFAULT_SETTINGS) -> FuelBuild:
    return FuelBuild.load(spark, data_dir, settings)


# ---------------------------------------------------------------- ingest jobs
def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed rows with a valid period on or after the start week and a numeric value."""
    b = _build(spark, data_dir)
    return b.clean_observations.select("series", "feed", "batch_id", "landed_at", "obs_date", "value")


def ingest_feed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current observations: one row per (series, obs_date), latest landing wins."""
    return _build(spark, data_dir).observations


def quarantine_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with a malformed period, kept with reason 'bad_period'."""
    return feeds.quarantine_feed_rows(read_table(spark, data_dir, "feed_rows"))


def audit_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, rows and completeness of every (feed, batch) landing."""
    return feeds.audit_feed_pages(read_table(spark, data_dir, "feed_rows"))


def ingest_spot_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).spot_legs


def ingest_us_retail_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).us_retail_raw


def ingest_regional_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).regional_raw


def ingest_price_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).bulletin_prices


def ingest_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).daily_rates


def ingest_manual_gasoil(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).gasoil_daily


# ------------------------------------------------------------------ datasets
def weekly_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly spreads and levels per spot market on the week axis, rounded to 2 dp."""
    return _build(spark, data_dir).weekly_margins


def daily_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spreads, 7-day trailing means and levels per spot market on the day axis."""
    return _build(spark, data_dir).daily_margins


def retail_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly pump prices of members and the US on the week axis, rounded to 4 dp."""
    return _build(spark, data_dir).retail_prices


def exchange_rates_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD and SEK per EUR holding on each axis Monday, rounded to 4 dp."""
    return _build(spark, data_dir).exchange_rates_weekly


def regional_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly US area prices per litre per (code, fuel) on the week axis."""
    return _build(spark, data_dir).regional_prices


# ---------------------------------------------------------- building blocks
def week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).week_axis


def weekly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain weekly mean per survey series (nationwide and areas)."""
    return _build(spark, data_dir).survey_weekly_mean.select("series", "week_start", "mean_usd_per_gal", "n_obs")


def covered_weekly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).weekly_legs.select("market", "leg", "week_start", "value", "n_obs")


def pivot_weekly_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).pivot_weekly_legs


def gasoil_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).gasoil_weekly.select("week_start", "usd_per_tonne", F.col("n_obs").cast("bigint"))


def observation_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).day_axis


def daily_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).daily_legs


def trailing_mean_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).trailing_means


def range_aggregate_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).range_aggregate


def asof_weekly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).asof_rates


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail prices (unrounded) in EUR, USD and SEK at the same week's rates."""
    b = _build(spark, data_dir)
    prices = b.retail_prices_unrounded.select("cc", "fuel", "tax", "week_start", "currency", "value")
    converted = pricing.convert_to_targets(prices, b.asof_rates, CONVERSION_TARGETS)
    return converted.select("cc", "fuel", "tax", "week_start", "target", "value")


def harmonise_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).harmonised_retail


def align_to_week_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every survey series with a weekly mean times every axis week."""
    b = _build(spark, data_dir)
    means = b.survey_weekly_mean.select("series", "week_start", F.col("mean_usd_per_gal").alias("value"))
    series = means.select("series").distinct()
    return ts.align_to_axis(means, b.week_axis, series, ["series"], "week_start").select("series", "week_start", "value")


def observed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).observed_retail_series


def pack_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly margin series as axis-aligned arrays; an all-NULL series is []."""
    packed = documents.packed_weekly_margins(_build(spark, data_dir))
    return packed.select("market", "series_key", "values", F.size("values").cast("int").alias("n"))


def pack_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.pack_rates(_build(spark, data_dir).exchange_rates_weekly, PUBLISHED_CURRENCIES)


def unpack_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly margins document read back into (key, position, date, value) rows."""
    doc = documents.weekly_margins_document(_build(spark, data_dir))
    body = doc.body.select(F.col("entry.market").alias("market"), F.col("entry.key").alias("series_key"), F.col("entry.values").alias("values"))
    return publish.unpack_series(doc.header, body, ["market", "series_key"])


def round_for_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly spreads rounded once, half away from zero, to 2 dp."""
    s = _build(spark, data_dir).weekly_spreads
    return s.select("market", "series_key", "week_start", round_half_away("usd_per_bbl", MARGIN_DP).alias("rounded"))


def convert_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot legs per barrel and per litre."""
    legs = _build(spark, data_dir).spot_legs
    is_ulsd = F.col("leg") == "ulsd"
    per_bbl = F.when(is_ulsd, units.convert_unit("value", "gal", "bbl")).otherwise(F.col("value"))
    per_l = F.when(is_ulsd, units.convert_unit("value", "gal", "l")).otherwise(units.convert_unit("value", "bbl", "l"))
    return legs.select("series", "obs_date", per_bbl.alias("value_per_bbl"), per_l.alias("value_per_l"))


def parse_price_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return bulletin.parse_price_labels(read_table(spark, data_dir, "workbook_cells"))


def excel_serial_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return bulletin.excel_serial_dates(read_table(spark, data_dir, "workbook_cells"))


def attach_bulletin_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return bulletin.attach_bulletin_headers(read_table(spark, data_dir, "workbook_cells"))


def keep_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return bulletin.bulletin_member_cells(read_table(spark, data_dir, "workbook_cells"), read_table(spark, data_dir, "members"))


def enrich_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly survey means joined to the declared area attributes."""
    b = _build(spark, data_dir)
    areas = catalog.area_catalog(b.inputs.series_catalog)
    return b.survey_weekly_mean.join(areas, "series", "inner").select(
        "series", "code", "label", "geo", "fuel", "week_start", "mean_usd_per_gal"
    )


# --------------------------------------------------------------------- views
def classify_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.classify_threshold(_build(spark, data_dir).weekly_margins, DEFAULT_THRESHOLD)


def select_series_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.select_series_fallback(_build(spark, data_dir).weekly_margins, "gasoil_brent")


def omitted_members(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return views.omitted_members(b.observed_retail_series, b.retail_labels)


def crude_vs_pump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core-market crude levels beside nationwide with-tax pump prices, per axis week."""
    b = _build(spark, data_dir)
    crude = b.pivot_weekly_legs.where(F.col("market") == CORE_MARKET).select("week_start", pricing.BRENT, pricing.WTI)
    pump = ts.pivot_legs(
        b.us_weekly, ["week_start"], "fuel", "usd_per_gal", [("diesel", "diesel_usd_per_gal"), ("gasoline", "gasoline_usd_per_gal")]
    )
    axis = F.broadcast(b.week_axis)
    return axis.join(crude, "week_start", "left").join(pump, "week_start", "left").select(
        "week_start", pricing.BRENT, pricing.WTI, "diesel_usd_per_gal", "gasoline_usd_per_gal"
    )


def regions_vs_national(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    j = b.regional_prices_unrounded.join(b.national_per_litre, ["week_start", "fuel"], "left")
    return j.select("code", "fuel", "week_start", "value", "national", (F.col("value") - F.col("national")).alias("gap"))


def coverage_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.coverage_span(_build(spark, data_dir).retail_prices)


def observation_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return views.observation_lag(b.weekly_margins, b.settings.built_on)


def latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.latest_value(_build(spark, data_dir).retail_prices)


def geography_level(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    with_rows = b.regional_raw.select("series").distinct()
    areas = catalog.area_catalog(b.inputs.series_catalog).join(with_rows, "series", "left_semi")
    return views.geography_level(areas)


def retail_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two highest and two lowest countries per slice by latest price in EUR."""
    b = _build(spark, data_dir)
    latest = views.latest_value(b.retail_prices)
    currency = b.observed_retail_series.select("cc", "fuel", "tax", "currency")
    priced = latest.join(currency, ["cc", "fuel", "tax"], "inner")
    eur = pricing.convert_currency(priced, b.asof_rates, "EUR").where(F.col("value").isNotNull())
    return views.extremes(eur.withColumnRenamed("value", "value_eur"))


def last_axis_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.last_axis_points(_build(spark, data_dir).day_axis, 120)


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.order_series(_build(spark, data_dir).observed_retail_series)


def axis_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.axis_steps(_build(spark, data_dir).week_axis, "week_start", "prev_week")


def revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.revision_log(_build(spark, data_dir).clean_observations)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.late_arrivals(_build(spark, data_dir).clean_observations)


def guard_synthetic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.guard_synthetic_publish(read_table(spark, data_dir, "build_runs"))


def record_build_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frozen run facts of every run that has valid settings (a run without
    min_week_obs cannot be recorded), as stored in a folder of each run."""
    runs = read_table(spark, data_dir, "build_runs")
    meta = publish.build_meta_rows(runs.where(F.col("min_week_obs").isNotNull()))
    return publish.store_build_meta(meta, fresh_dir(spark, "build-meta"))


# -------------------------------------------------------------------- checks
def check_week_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.week_axis_check(_build(spark, data_dir))


def check_build_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_build_meta(read_table(spark, data_dir, "build_runs"))


def check_spot_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.spot_unique_check(_build(spark, data_dir))


def check_survey_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.survey_unique_check(_build(spark, data_dir))


def check_members_present(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.members_present_check(_build(spark, data_dir))


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.value_ranges_check(_build(spark, data_dir))


def check_fx_grid_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fx_grid_check(_build(spark, data_dir))


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.freshness_check(_build(spark, data_dir))


def check_leg_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.leg_coverage_check(_build(spark, data_dir))


def check_trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trailing_mean_check(_build(spark, data_dir))


def check_day_axis_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.day_axis_unique_check(_build(spark, data_dir))


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required staging tables and settings columns of a build (V1a); empty
    when all are present."""
    b = _build(spark, data_dir)
    return quality.schema_check(spark, quality.staging_tables(b))


def check_aligned_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.aligned_arrays_check(_build(spark, data_dir))


def check_rates_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rates_complete_check(_build(spark, data_dir))


def check_shared_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.shared_axis_check(quality.weekly_headers(_build(spark, data_dir)))


def check_days_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.days_ascending_check(documents.daily_margins_document(_build(spark, data_dir)).header)


def check_stamp_and_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamps of the documents of every run, read back from storage, that
    contradict the run's stored settings."""
    meta = record_build_meta(spark, data_dir)
    root = fresh_dir(spark, "stamps")
    documents.write_stamps(meta, root)
    return quality.stamp_and_pairing_check(meta, documents.read_stamps(spark, root))


def check_region_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.region_members_check(_build(spark, data_dir))


def summarise_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and first five keys of the raw spot duplicate check."""
    v = quality.spot_unique_check(_build(spark, data_dir))
    key = F.concat(F.col("series"), F.lit("@"), F.date_format("obs_date", "yyyy-MM-dd"))
    return checks.summarise_violations(v, key, 5, order=["series", "obs_date"])


def staging_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered staging check report of a build with the default settings,
    run on its staging tables as written to a fresh folder."""
    stored, sb = build.write_staging(_build(spark, data_dir), fresh_dir(spark, "build"))
    return quality.staging_check_report(sb, stored)


def check_document_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape faults of the five documents written to a fresh folder and read back."""
    b = _build(spark, data_dir)
    root = fresh_dir(spark, "documents")
    build.write_documents(b, root)
    return quality.document_shape_check(build.stored_lines(spark, root))


def staging_check_report_strict_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered staging checks of a synthetic build, which is spared the
    freshness of its spot data."""
    b = _build(spark, data_dir, DEFAULT_SETTINGS.with_(strict=False))
    stored, sb = build.write_staging(b, fresh_dir(spark, "build"))
    return quality.decided_report(sb, stored)


def document_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check of the five documents of a build, counted on the written files."""
    b = _build(spark, data_dir)
    root = fresh_dir(spark, "build")
    _, staged = build.write_staging(b, root)
    build.write_documents(staged, f"{root}/documents")
    return build.document_check_report(build.stored_lines(spark, f"{root}/documents"), b.settings.strict)


# ------------------------------------------------------------ build and publish
def write_published_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five documents of a build to a fresh folder and report what
    was written, read back from storage: document, n_lines, n_bytes,
    n_null_values (explicit JSON nulls kept in arrays and optional fields)."""
    b = _build(spark, data_dir)
    root = fresh_dir(spark, "documents")
    for doc in documents.all_documents(b):
        publish.write_document(doc, f"{root}/{doc.name}")
    lines = publish.read_document_lines(spark, f"{root}/*")
    per_line = lines.select(
        F.regexp_extract("folder", r"[^/]+$", 0).alias("document"),
        F.length("text").alias("n"),
        (F.size(F.split("text", "null")) - 1).alias("k"),
    )
    return per_line.groupBy("document").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("n").alias("n_bytes"), F.sum("k").alias("n_null_values")
    )


def _publishable_run(spark: SparkSession, data_dir: str) -> tuple[int, BuildSettings]:
    """Id and settings of the latest run that may publish (valid and not synthetic)."""
    guard = publish.guard_synthetic_publish(read_table(spark, data_dir, "build_runs")).where("publishable")
    runs = read_table(spark, data_dir, "build_runs").join(guard.select("run_id"), "run_id")
    row = runs.orderBy(F.col("built_on").desc(), F.col("run_id").desc()).first()
    if row is None:
        raise build.BuildFailed("no run may publish: each is synthetic or lacks min_week_obs")
    return row["run_id"], DEFAULT_SETTINGS.with_(built_on=row["built_on"], min_week_obs=row["min_week_obs"], strict=True)


def full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """A whole build with the settings of the latest publishable run, into a
    fresh folder below the checkpoint root. One row per dataset: run_id,
    dataset, status ('published', 'unchanged', or 'stopped' when a check
    failed) and failed_check (the first one, else NULL)."""
    run_id, settings = _publishable_run(spark, data_dir)
    summary = build.run_build(spark, data_dir, fresh_dir(spark, "build"), settings)
    failed = summary.where("kind = 'check' AND status = 'fail'").agg(F.min_by("name", "seq").alias("failed_check"))
    status = F.when(F.col("failed_check").isNotNull(), F.lit("stopped")).otherwise(F.col("status"))
    dataset = F.when(F.col("name") == documents.EXCHANGE_RATES, "exchange_rates_weekly").otherwise(F.col("name"))
    return summary.where("kind = 'document'").crossJoin(failed).select(
        F.lit(run_id).cast("bigint").alias("run_id"), dataset.alias("dataset"), status.alias("status"), "failed_check"
    )


def reverify_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a build, then rerun every check on what it stored, with its own
    stored settings."""
    _, settings = _publishable_run(spark, data_dir)
    root = fresh_dir(spark, "build")
    build.run_build(spark, data_dir, root, settings)
    return build.reverify_build(spark, data_dir, root)


def publish_changed_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a build twice with different generation dates: the second
    publication keeps every unchanged document. Columns: document, first,
    second (statuses of the two publications)."""
    root = fresh_dir(spark, "publish")
    b = FuelBuild.load(spark, data_dir, DEFAULT_SETTINGS)
    candidate_a = f"{root}/candidate-a"
    for doc in documents.all_documents(b):
        publish.write_document(doc, f"{candidate_a}/{doc.name}")
    first = build.publish_documents(spark, candidate_a, f"{root}/published", DEFAULT_SETTINGS)
    first_rows = {r["document"]: r["status"] for r in first.collect()}
    b2 = b.stamped(DEFAULT_SETTINGS.built_on)
    candidate_b = f"{root}/candidate-b"
    for doc in documents.all_documents(b2):
        lines = publish.document_lines(doc).withColumn(
            "line", F.regexp_replace("line", r'"generated":"[^"]*"', '"generated":"' + "rerun" + '"')
        )
        lines.orderBy("ord").select("line").write.mode("overwrite").text(f"{candidate_b}/{doc.name}")
    second = build.publish_documents(spark, candidate_b, f"{root}/published", DEFAULT_SETTINGS)
    rows = [(r["document"], first_rows.get(r["document"]), r["status"]) for r in second.collect()]
    return spark.createDataFrame(rows, "document string, first string, second string")


# ---------------------------------------------------------------- streaming
def stream_feed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed rows consumed as a stream into the current observations."""
    from priceseries.streaming import observations as so

    source = so.feed_rows_source(data_dir)
    schema = spark.read.parquet(source).schema
    return so.stream_observations(spark, source, fresh_dir(spark, "stream"), schema)


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of the early batches, then every later batch merged in order."""
    from priceseries.streaming import observations as so

    return so.upsert_in_batches(spark, read_table(spark, data_dir, "feed_rows"), fresh_dir(spark, "upsert"))
