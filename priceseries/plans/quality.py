"""Staging and document checks of a build, and the ordered check report.

Staging checks run on the staging tables before anything is published; the
first failing check, in the order of :data:`STAGING_CHECK_ORDER`, decides the
build's error. Document checks run on the packed documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceseries.config import CORE_MARKET, FOCUS_COUNTRY, PUBLISHED_CURRENCIES
from priceseries.functions.columns import monday_of
from priceseries.operators import checks, publish
from priceseries.plans import documents
from priceseries.plans.fuel import LEG_COLUMNS, FuelBuild
from priceseries.session import checkpoint_root

# Staging checks in execution order: schema, emptiness and settings first,
# then the axis, uniqueness, membership, ranges, rates, freshness, coverage
# and the daily path.
STAGING_CHECK_ORDER = (
    "V1a", "V1b", "V1c", "V1d", "V1e", "V1", "V2a", "V2b", "V2c", "V3", "V4", "V5", "V6",
    "V7", "V7b", "V13", "V14", "V15", "V16",
)

# Freshness of spot data, which a synthetic build doesn't have.
STRICT_ONLY = ("V7", "V16")

# Checks on the written documents, in the order they decide a build's error.
DOCUMENT_CHECK_ORDER = ("VP", "V8", "V8b", "V9", "V10", "V11", "V11b", "V12", "V17", "V18a", "V18")

# Staging tables every build must produce, and the settings columns.
REQUIRED_TABLES = (
    "build_meta", "spot_raw", "spot_daily", "retail_us_raw", "region_raw", "bulletin_raw", "week_calendar",
    "fx_weekly", "legs_weekly", "weekly_spreads", "day_axis", "legs_daily", "daily_spreads", "daily_means",
)
REQUIRED_COLUMNS = {"build_meta": ("strict", "min_week_obs", "built_on")}


def _d(c):
    return F.date_format(c, "yyyy-MM-dd")


def week_axis_check(b: FuelBuild) -> DataFrame:
    return checks.check_week_axis(b.week_axis, b.settings.built_on)


def spot_unique_check(b: FuelBuild) -> DataFrame:
    return checks.check_spot_unique(b.spot_raw)


def survey_unique_check(b: FuelBuild) -> DataFrame:
    return checks.check_survey_unique(b.bulletin_prices, b.us_retail_raw)


def members_present_check(b: FuelBuild) -> DataFrame:
    return checks.check_members_present(b.bulletin_prices, b.inputs.members)


def value_ranges_check(b: FuelBuild) -> DataFrame:
    focus = b.retail_prices_unrounded.where(
        (F.col("cc") == FOCUS_COUNTRY) & (F.col("fuel") == "diesel") & (F.col("tax") == "with")
    )
    v4 = checks.check_range(focus, "V4", "cc", "week_start", "value", 1.0, 3.0)
    spreads = b.weekly_spreads.where(
        (F.col("market") == CORE_MARKET) & F.col("series_key").isin("ulsd_brent", "ulsd_wti")
    )
    v5 = checks.check_range(spreads, "V5", "series_key", "week_start", "usd_per_bbl", -20.0, 120.0)
    return v4.unionByName(v5)


def fx_grid_check(b: FuelBuild) -> DataFrame:
    return checks.check_grid_complete(b.week_axis, b.exchange_rates_weekly, PUBLISHED_CURRENCIES)


def freshness_check(b: FuelBuild) -> DataFrame:
    """V7 and V16 on strict builds only; V7b on every build."""
    s = b.settings
    axis_end = b.week_axis.agg(F.max("week_start").alias("e"))
    core_weekly = b.weekly_spreads.where((F.col("market") == CORE_MARKET) & F.col("usd_per_bbl").isNotNull())
    last_weekly = core_weekly.agg(F.max("week_start").alias("last_date"))
    last_eu = b.bulletin_prices.agg(F.max(monday_of("obs_date")).alias("last_date"))
    core_daily = b.daily_spreads.where((F.col("market") == CORE_MARKET) & F.col("usd_per_bbl").isNotNull())
    last_daily = core_daily.agg(F.max("obs_date").alias("last_date"))
    v7b = checks.check_fresh(last_eu.crossJoin(axis_end), F.col("e"), "V7b", 14)
    out = v7b
    if s.strict:
        v7 = checks.check_fresh(last_weekly.crossJoin(axis_end), F.col("e"), "V7", 21)
        v16 = checks.check_fresh(last_daily, F.lit(s.as_of), "V16", 20)
        out = v7.unionByName(v7b).unionByName(v16)
    return out


def leg_coverage_check(b: FuelBuild) -> DataFrame:
    return checks.check_leg_coverage(b.pivot_weekly_legs, b.spot_legs, b.settings.min_week_obs, LEG_COLUMNS)


def trailing_mean_check(b: FuelBuild) -> DataFrame:
    """Means go to the task of their market, where the recount is."""
    return checks.check_trailing_mean(b.trailing_means.repartition("market"), b.range_aggregate, b.settings.min_week_obs)


def day_axis_unique_check(b: FuelBuild) -> DataFrame:
    return checks.check_day_axis_unique(b.day_axis)


def staging_tables(b: FuelBuild) -> dict:
    """The staging tables of a build by name, with the settings as a one-row table."""
    s = b.settings
    meta = b.spark.createDataFrame(
        [(s.strict, s.min_week_obs, s.built_on)], "strict boolean, min_week_obs int, built_on date"
    )
    return {
        "build_meta": meta,
        "spot_raw": b.spot_raw,
        "spot_daily": b.spot_legs,
        "retail_us_raw": b.us_retail_raw,
        "region_raw": b.regional_raw,
        "bulletin_raw": b.bulletin_prices,
        "week_calendar": b.week_axis,
        "fx_weekly": b.exchange_rates_weekly,
        "legs_weekly": b.pivot_weekly_legs,
        "weekly_spreads": b.weekly_spreads,
        "day_axis": b.day_axis,
        "legs_daily": b.daily_legs,
        "daily_spreads": b.daily_spreads,
        "daily_means": b.trailing_means,
    }


def schema_check(spark: SparkSession, tables: dict) -> DataFrame:
    """V1a on table schemas only: check, object, missing."""
    rows = checks.check_schema(tables, REQUIRED_TABLES, REQUIRED_COLUMNS)
    return spark.createDataFrame(rows, "check string, object string, missing string")


def staging_violation_keys(b: FuelBuild, tables: dict | None = None, only: str | None = None) -> DataFrame:
    """All staging violations as (check, key) text rows, in one plan, or those of
    the check ``only``.

    V2a looks at the stored spot legs: landings repeat by design and are
    resolved before, so only a repeat that survived stops a build."""
    tables = tables or staging_tables(b)

    def settings_faults() -> DataFrame:
        complete = F.count_if(F.col("min_week_obs").isNotNull() & F.col("built_on").isNotNull()).alias("n")
        return tables["build_meta"].agg(complete).where(F.col("n") != 1).select(
            F.lit("V1d").alias("check"), F.concat(F.lit("settings rows: "), F.col("n").cast("string")).alias("key")
        )

    found = {
        ("V1a",): lambda: (schema_check(b.spark, tables), F.concat_ws(".", "object", "missing")),
        ("V1b",): lambda: (checks.check_not_empty(tables["week_calendar"], "V1b", "week axis"), F.col("detail")),
        ("V1c",): lambda: (checks.check_not_empty(tables["day_axis"], "V1c", "day axis"), F.col("detail")),
        ("V1d",): lambda: (settings_faults(), F.col("key")),
        ("V1e", "V1"): lambda: (week_axis_check(b).where(F.col("check") != "V1b"), F.coalesce(_d("week_start"), F.col("detail"))),
        ("V2a",): lambda: (checks.check_spot_unique(tables["spot_daily"]), F.concat_ws("@", "series", _d("obs_date"))),
        ("V2b", "V2c"): lambda: (survey_unique_check(b), F.col("key_text")),
        ("V3",): lambda: (members_present_check(b), F.coalesce(F.col("cc"), F.lit("no rows"))),
        ("V4", "V5"): lambda: (value_ranges_check(b), F.concat_ws("@", "key_text", _d("week_start"))),
        ("V6",): lambda: (fx_grid_check(b), F.concat_ws("@", "currency", _d("week_start"))),
        ("V7", "V7b", "V16"): lambda: (freshness_check(b), F.coalesce(_d("last_date"), F.lit("none"))),
        ("V13",): lambda: (leg_coverage_check(b), F.concat_ws("@", "market", "leg", _d("week_start"))),
        ("V14",): lambda: (trailing_mean_check(b), F.concat_ws("@", "market", "series_key", _d("obs_date"), "kind")),
        ("V15",): lambda: (day_axis_unique_check(b), _d("obs_date")),
    }
    parts = [find() for names, find in found.items() if only is None or only in names]
    keys = reduce(DataFrame.unionByName, [rows.select("check", key.alias("key")) for rows, key in parts])
    return keys if only is None else keys.where(F.col("check") == only)


def check_report(violations: DataFrame, order: tuple[str, ...], first: int = 1) -> DataFrame:
    """The checks of ``order``, numbered from ``first``, with what ``violations``
    (check, key) holds against them: seq, check, status, n_violations, first_keys."""
    spark = violations.sparkSession
    names = spark.createDataFrame(list(enumerate(order, first)), "seq int, check string")
    # The violations feed both the counts and the first keys; they are
    # computed once and kept in the shared checkpoint folder.
    checkpoint_root(spark)
    summary = checks.summarise_violations(violations.checkpoint(eager=True), F.col("key"))
    return F.broadcast(names).join(summary, "check", "left").select(
        "seq",
        "check",
        F.when(F.col("n_violations") > 0, F.lit("fail")).otherwise(F.lit("pass")).alias("status"),
        F.coalesce(F.col("n_violations"), F.lit(0)).cast("bigint").alias("n_violations"),
        "first_keys",
    )


def with_first_failure(report: DataFrame) -> DataFrame:
    """``report`` with ``error``, the first failing check, on every row."""
    return report.crossJoin(report.where(F.col("status") == "fail").agg(F.min_by("check", "seq").alias("error")))


def staging_check_report(b: FuelBuild, tables: dict | None = None) -> DataFrame:
    """Every staging check in execution order with its violation count, first
    keys and status; ``error`` names the first failing check on every row.
    Columns: seq, check, status, n_violations, first_keys, error."""
    return with_first_failure(check_report(staging_violation_keys(b, tables), STAGING_CHECK_ORDER))


def decided_report(b: FuelBuild, tables: dict) -> DataFrame:
    """The staging check report in words: position, check, status ('passed', 'failed',
    or 'skipped' for the checks a synthetic build is spared), n_violations (NULL where
    skipped), and whether the check decides the build's error."""
    report = staging_check_report(b, tables)
    skipped = F.lit(not b.settings.strict) & F.col("check").isin(*STRICT_ONLY)
    status = F.when(skipped, F.lit("skipped")).when(F.col("n_violations") > 0, F.lit("failed")).otherwise(F.lit("passed"))
    return report.select(
        F.col("seq").alias("position"), "check", status.alias("status"), F.when(~skipped, F.col("n_violations")).alias("n_violations"),
        F.col("check").eqNullSafe(F.col("error")).alias("decides"),
    )


# ---------------------------------------------------------- document checks
def aligned_arrays_check(b: FuelBuild) -> DataFrame:
    """V9 weekly margins, V10 retail, V11b regional, V17 daily margins: arrays
    whose length differs from the axis, except named empty exemptions.
    Columns: check, key_text, n, axis_n."""
    week_n = b.week_axis.agg(F.count(F.lit(1)).cast("int").alias("axis_n"))
    day_n = b.day_axis.agg(F.count(F.lit(1)).cast("int").alias("axis_n"))

    def bad(packed, check, key, axis_n, exempt=()):
        n = F.size("values").cast("int")
        allowed = F.coalesce((F.col("n") == 0) & F.col("_k").isin(*exempt), F.lit(False)) if exempt else F.lit(False)
        return (
            packed.select(F.col(key[-1]).alias("_k"), F.concat_ws("|", *key).alias("key_text"), n.alias("n"))
            .crossJoin(axis_n)
            .where(~F.col("n").eqNullSafe(F.col("axis_n")) & ~allowed)
            .select(F.lit(check).alias("check"), "key_text", "n", "axis_n")
        )

    weekly = bad(documents.packed_weekly_margins(b), "V9", ["market", "series_key"], week_n, documents.EMPTY_ALLOWED["weekly_margins"])
    retail = bad(documents.packed_retail(b), "V10", ["cc", "fuel", "tax"], week_n)
    regional = bad(documents.packed_regional(b), "V11b", ["code", "fuel"], week_n)
    daily = bad(documents.packed_daily_margins(b), "V17", ["market", "series_key"], day_n, documents.EMPTY_ALLOWED["daily_margins"])
    return weekly.unionByName(retail).unionByName(regional).unionByName(daily)


def rates_complete_check(b: FuelBuild) -> DataFrame:
    """V11: a published rate array that is NULL, of the wrong length or holds a NULL."""
    packed = publish.pack_rates(b.exchange_rates_weekly, PUBLISHED_CURRENCIES)
    axis_n = b.week_axis.agg(F.count(F.lit(1)).cast("int").alias("axis_n"))
    fault = (
        F.when(F.col("rates").isNull(), F.lit("null"))
        .when(F.size("rates") != F.col("axis_n"), F.lit("length"))
        .when(F.exists("rates", lambda x: x.isNull()), F.lit("null_element"))
    )
    return packed.crossJoin(axis_n).select(F.lit("V11").alias("check"), "currency", fault.alias("fault")).where(
        F.col("fault").isNotNull()
    )


# The array check of each document.
WRITTEN_ARRAYS = {
    documents.WEEKLY_MARGINS: "V9",
    documents.RETAIL_PRICES: "V10",
    documents.EXCHANGE_RATES: "V11",
    documents.REGIONAL_PRICES: "V11b",
    documents.DAILY_MARGINS: "V17",
}
SERIES_NAMES = tuple(sorted({key for names in documents.SERIES_KEYS.values() for key in names}))
_ENTRY_SCHEMA = f"""kind string, entry struct<{", ".join(f"{name}:string" for name in SERIES_NAMES)},
    values:array<double>, rates:array<double>>"""


def line_facts(lines: DataFrame) -> DataFrame:
    """What the checks need to know about each line of stored documents
    (``publish.read_document_lines``), without its values. Several checks read it, so
    storing it lets them parse the lines once.

    Columns: folder; shape, what the line holds whatever its form; header, where it is
    one (``publish.HEADER_SCHEMA``); and series, the names and array sizes of an entry.
    """

    def part(path: str, kind: str = "variant"):
        return F.try_variant_get("json", f"$.{path}", kind)

    def is_a(path: str, kind: str):
        return F.coalesce(F.schema_of_variant(part(path)).startswith(kind), F.lit(False))

    shape = F.struct(
        F.col("json").isNull().alias("broken"),
        part("kind", "string").alias("kind"),
        part("ord", "int").alias("ord"),
        part("document", "string").alias("document"),
        part("axis_name", "string").alias("axis_name"),
        is_a("axis", "ARRAY").alias("axis"),
        is_a("meta", "OBJECT").alias("meta"),
        is_a("meta.synthetic", "BOOLEAN").alias("synthetic"),
        is_a("entry.values", "ARRAY").alias("values"),
        is_a("entry.rates", "ARRAY").alias("rates"),
        *[part(f"entry.{name}", "string").isNotNull().alias(f"with_{name}") for name in SERIES_NAMES],
    )
    parsed = lines.select("folder", shape.alias("shape"), publish.header_of("text").alias("header"), F.from_json("text", _ENTRY_SCHEMA).alias("e"))
    series = F.struct(
        *[F.col(f"e.entry.{name}").alias(name) for name in SERIES_NAMES],
        F.size("e.entry.values").alias("n_values"),
        F.size("e.entry.rates").alias("n_rates"),
        F.exists("e.entry.rates", lambda x: x.isNull()).alias("rate_gap"),
    )
    return parsed.select("folder", "shape", "header", F.when(F.col("e.kind") == "entry", series).alias("series"))


def written_arrays_check(lines: DataFrame) -> DataFrame:
    """V9, V10, V11, V11b and V17 on documents as they are stored
    (``publish.read_document_lines``): see :func:`array_faults`."""
    return array_faults(line_facts(lines))


def array_faults(facts: DataFrame) -> DataFrame:
    """Series whose array is absent or not as long as the document's axis, unless it
    may be empty, and rates with a NULL. ``facts`` are those of :func:`line_facts`.
    Columns: check, key."""
    axes = facts.where("header IS NOT NULL").select("folder", "header.document", F.size("header.axis").alias("axis_n"))
    series = facts.where("series IS NOT NULL").select("folder", "series.*").join(F.broadcast(axes), "folder")
    out = None
    for document, check in WRITTEN_ARRAYS.items():
        size = F.col("n_rates" if document == documents.EXCHANGE_RATES else "n_values")
        right = size == F.col("axis_n")
        if document == documents.EXCHANGE_RATES:
            right = right & ~F.col("rate_gap")
        if document in documents.EMPTY_ALLOWED:
            right = right | ((size == 0) & F.col("key").isin(*documents.EMPTY_ALLOWED[document]))
        bad = series.where((F.col("document") == document) & ~F.coalesce(right, F.lit(False)))
        bad = bad.select(F.lit(check).alias("check"), F.concat_ws("|", *documents.SERIES_KEYS[document]).alias("key"))
        out = bad if out is None else out.unionByName(bad)
    return out


def shared_axis_check(headers: DataFrame, reference: str = documents.WEEKLY_MARGINS) -> DataFrame:
    """V12: weekly documents whose axis is NULL or differs from the weekly
    margins document's (which must itself be non-NULL). ``headers``:
    document, axis."""
    ref = headers.where(F.col("document") == reference).select(F.col("axis").alias("_ref"))
    j = headers.crossJoin(F.broadcast(ref))
    bad = F.col("axis").isNull() | F.col("_ref").isNull() | ~F.col("axis").eqNullSafe(F.col("_ref"))
    missing_ref = ref.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0).select(
        F.lit("V12").alias("check"), F.lit(reference).alias("document")
    )
    return j.where(bad).select(F.lit("V12").alias("check"), "document").unionByName(missing_ref).distinct()


def days_ascending_check(daily_header: DataFrame) -> DataFrame:
    """V18a when the day array is NULL or empty; V18 per position whose day is
    not after the previous one. Columns: check, position."""
    empty = daily_header.where(F.col("axis").isNull() | (F.size("axis") == 0)).select(
        F.lit("V18a").alias("check"), F.lit(None).cast("int").alias("position")
    )
    steps = daily_header.where(F.size("axis") > 1).select(
        F.posexplode(F.arrays_zip(F.slice("axis", 1, F.size("axis") - 1).alias("prev"), F.slice("axis", 2, F.size("axis")).alias("cur"))).alias("p", "z")
    )
    bad = steps.where(~F.coalesce(F.to_date("z.cur") > F.to_date("z.prev"), F.lit(False))).select(
        F.lit("V18").alias("check"), (F.col("p") + 1).cast("int").alias("position")
    )
    return empty.unionByName(bad)


def weekly_headers(b: FuelBuild) -> DataFrame:
    docs = [
        documents.weekly_margins_document(b),
        documents.retail_document(b),
        documents.exchange_rates_document(b),
        documents.regional_document(b),
    ]
    out = None
    for d in docs:
        h = d.header.select("document", "axis")
        out = h if out is None else out.unionByName(h)
    return out


def stamp_and_pairing_check(meta: DataFrame, headers: DataFrame) -> DataFrame:
    """V8b per run and document whose stored ``synthetic`` is NULL or differs from
    not strict; VP per run whose settings and weekly margins document disagree, where
    both can be read. ``meta``: run_id, strict; ``headers``: run_id, document,
    synthetic. Columns: check, run_id, document."""
    stamped = meta.select("run_id", (~F.col("strict")).alias("expected")).join(headers, "run_id")
    wrong = stamped.where(~F.col("synthetic").eqNullSafe(F.col("expected")))
    weekly = (F.col("document") == documents.WEEKLY_MARGINS) & F.col("synthetic").isNotNull() & F.col("expected").isNotNull()
    return wrong.select(F.lit("V8b").alias("check"), "run_id", "document").unionByName(
        wrong.where(weekly).select(F.lit("VP").alias("check"), "run_id", "document")
    )


def document_shape_check(lines: DataFrame) -> DataFrame:
    """V8 on documents read back as raw JSON lines (``publish.read_document_lines``):
    see :func:`shape_faults`."""
    return shape_faults(line_facts(lines))


def shape_faults(facts: DataFrame) -> DataFrame:
    """Documents whose lines (:func:`line_facts`) do not make a whole document.

    Per document the first fault wins: no header, a line that is not JSON, no closing
    line or a gap between the series, an axis that is not an array, weeks in the daily
    document, meta that is not an object, no series, a series without one of its keys,
    no values, rates that are not arrays, a synthetic flag that is not a boolean.
    Columns: check, document, fault.
    """
    is_header, is_series = F.col("kind") == "header", F.col("kind") == "entry"
    found = facts.select("folder", "shape.*").groupBy("folder").agg(
        F.max(F.when(is_header, F.col("document"))).alias("document"),
        F.max(F.when(is_header, F.col("axis_name"))).alias("axis_name"),
        *[F.coalesce(F.max(F.when(is_header, F.col(name))), F.lit(False)).alias(name) for name in ("axis", "meta", "synthetic")],
        F.count_if("broken").alias("broken"),
        F.count_if(F.col("kind") == "end").alias("ends"),
        F.count_if(is_series).alias("series"),
        F.max(F.when(is_series, F.col("ord"))).alias("last"),
        *[F.count_if(is_series & F.col(name)).alias(name) for name in ("values", "rates", *[f"with_{n}" for n in SERIES_NAMES])],
    )
    keyless = F.lit(False)
    for document, names in documents.SERIES_KEYS.items():
        keyless = keyless | ((F.col("document") == document) & (F.least(*[F.col(f"with_{k}") for k in names], F.col("series")) < F.col("series")))
    of_rates = F.col("document") == documents.EXCHANGE_RATES
    fault = (
        F.when(F.col("document").isNull(), F.lit("no header"))
        .when(F.col("broken") > 0, F.lit("a line is not JSON"))
        .when((F.col("ends") == 0) | (F.col("last") != F.col("series")), F.lit("cut short"))
        .when(~F.col("axis"), F.lit("axis is not an array"))
        .when((F.col("document") == documents.DAILY_MARGINS) & (F.col("axis_name") == "weeks"), F.lit("daily document has weeks"))
        .when(~F.col("meta"), F.lit("meta is not an object"))
        .when(F.col("series") == 0, F.lit("no series"))
        .when(keyless, F.lit("a series lacks its keys"))
        .when(of_rates & (F.col("rates") < F.col("series")), F.lit("rates are not arrays"))
        .when(~of_rates & (F.col("values") == 0), F.lit("series lack their values"))
        .when(~F.col("synthetic"), F.lit("synthetic is not a boolean"))
    )
    return found.select(F.lit("V8").alias("check"), F.coalesce("document", "folder").alias("document"), fault.alias("fault")).where(
        F.col("fault").isNotNull()
    )


def region_members_check(b: FuelBuild) -> DataFrame:
    """Warnings on area surveys: 'dup' per (series, week) with more than one raw
    row; 'absent' per declared area series without a row in the latest week.
    Columns: kind, series, week_start, n."""
    from priceseries.sources import catalog

    raw = b.regional_raw
    dup = (
        raw.groupBy("series", "week_start").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .select(F.lit("dup").alias("kind"), "series", "week_start", "n")
    )
    latest = raw.agg(F.max("week_start").alias("w"))
    in_latest = raw.join(latest, raw["week_start"] == latest["w"], "inner").select("series").distinct()
    declared = catalog.area_catalog(b.inputs.series_catalog).select("series")
    absent = (
        declared.join(in_latest, "series", "left_anti")
        .crossJoin(latest.where(F.col("w").isNotNull()))
        .select(F.lit("absent").alias("kind"), "series", F.col("w").alias("week_start"), F.lit(0).cast("bigint").alias("n"))
    )
    return dup.unionByName(absent)
