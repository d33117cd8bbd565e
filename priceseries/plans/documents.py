"""The five published documents of a build.

* weekly margins: ``weeks`` axis; spreads and levels per spot market
* daily margins: ``days`` axis; spreads, their 7-day means (with ``of``) and levels
* retail prices: ``weeks``; every observed (cc, fuel, tax) series
* exchange rates: ``weeks``; the USD and SEK rate arrays
* regional prices: ``weeks``; every US area series with data
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceseries.config import PUBLISHED_CURRENCIES
from priceseries.operators import publish
from priceseries.operators import timeseries as ts
from priceseries.plans.fuel import FuelBuild, store_once

WEEKLY_MARGINS = "weekly_margins"
DAILY_MARGINS = "daily_margins"
RETAIL_PRICES = "retail_prices"
EXCHANGE_RATES = "exchange_rates"
REGIONAL_PRICES = "regional_prices"
DOCUMENT_NAMES = (WEEKLY_MARGINS, DAILY_MARGINS, RETAIL_PRICES, EXCHANGE_RATES, REGIONAL_PRICES)
WEEKLY_DOCUMENTS = (WEEKLY_MARGINS, RETAIL_PRICES, EXCHANGE_RATES, REGIONAL_PRICES)

# Declared margin series: key, label, kind, unit, the series a mean belongs
# to, and publication order within a market.
MARGIN_SERIES = (
    ("ulsd_brent", "ULSD – Brent", "spread", "USD/bbl", None, 1),
    ("ulsd_wti", "ULSD – WTI", "spread", "USD/bbl", None, 2),
    ("gasoil_brent", "Gasoil – Brent", "spread", "USD/bbl", None, 3),
    ("ulsd_brent_ma7", "ULSD – Brent, 7d", "ma", "USD/bbl", "ulsd_brent", 4),
    ("ulsd_wti_ma7", "ULSD – WTI, 7d", "ma", "USD/bbl", "ulsd_wti", 5),
    ("gasoil_brent_ma7", "Gasoil – Brent, 7d", "ma", "USD/bbl", "gasoil_brent", 6),
    ("brent", "Brent", "level", "USD/bbl", None, 7),
    ("wti", "WTI", "level", "USD/bbl", None, 8),
    ("ulsd", "ULSD", "level", "USD/gal", None, 9),
)

MARGIN_FORMULAE = {
    "ulsd_brent": "ulsd_usd_per_gal * 42 - brent_usd_per_bbl",
    "ulsd_wti": "ulsd_usd_per_gal * 42 - wti_usd_per_bbl",
    "gasoil_brent": "gasoil_usd_per_tonne / 7.45 - brent_usd_per_bbl",
}

# Who publishes the landed data, and under which terms.
SPOT_FEED = publish.Source(
    "EIA Open Data", "https://www.eia.gov/opendata/", "US Government work, public domain", ("SP.*.ULSD.D", "SP.*.BRENT.D", "SP.*.WTI.D")
)
NATIONAL_SURVEY = publish.Source(SPOT_FEED.name, SPOT_FEED.url, SPOT_FEED.licence, ("RT.AR000000.GASOLINE.W", "RT.AR000000.DIESEL.W"))
AREA_SURVEYS = publish.Source(SPOT_FEED.name, SPOT_FEED.url, SPOT_FEED.licence, ("RT.*.GASOLINE.W", "RT.*.DIESEL.W"))
MANUAL_GASOIL = publish.Source(
    "ICE Low Sulphur Gasoil, kept by hand", "https://www.ice.com/products/34361119/Low-Sulphur-Gasoil-Futures",
    "Not redistributable, supplied by the user", ("ICE gasoil settlement",),
)
PRICE_BULLETIN = publish.Source(
    "EU Weekly Oil Bulletin", "https://energy.ec.europa.eu/data-and-analysis/weekly-oil-bulletin_en",
    "European Commission open data (CC BY 4.0)", ("Euro-super 95", "Gas oil automobile"),
)
REFERENCE_RATES = publish.Source(
    "ECB reference rates", "https://data.ecb.europa.eu/", "ECB open data, attribution required",
    tuple(f"EXR.D.{currency}.EUR.SP00.A" for currency in PUBLISHED_CURRENCIES),
)

# The sources of each document.
SOURCES = {
    WEEKLY_MARGINS: (SPOT_FEED, MANUAL_GASOIL),
    DAILY_MARGINS: (SPOT_FEED, MANUAL_GASOIL),
    RETAIL_PRICES: (PRICE_BULLETIN, NATIONAL_SURVEY),
    EXCHANGE_RATES: (REFERENCE_RATES,),
    REGIONAL_PRICES: (AREA_SURVEYS,),
}

# The keys that name one series of each document.
SERIES_KEYS = {
    WEEKLY_MARGINS: ("market", "key"),
    DAILY_MARGINS: ("market", "key"),
    RETAIL_PRICES: ("cc", "fuel", "tax"),
    EXCHANGE_RATES: ("currency",),
    REGIONAL_PRICES: ("code", "fuel"),
}

# Empty arrays allowed, by name only: the gasoil leg is kept by hand and may
# be absent.
EMPTY_ALLOWED = {
    WEEKLY_MARGINS: ("gasoil_brent",),
    DAILY_MARGINS: ("gasoil_brent", "gasoil_brent_ma7"),
}


def margin_series_defs(spark) -> DataFrame:
    return spark.createDataFrame(
        list(MARGIN_SERIES), "series_key string, label string, kind string, unit string, of string, ord int"
    )


def _meta(build: FuelBuild, document: str, formulae=None, note=None):
    return publish.meta_struct(build.settings.generated, not build.settings.strict, SOURCES[document], note, formulae)


def packed_weekly_margins(build: FuelBuild) -> DataFrame:
    """market, series_key, values: an all-NULL series packs to []."""
    return ts.pack_series(build.weekly_margins, ["market", "series_key"], "week_start", "value", empty_if_all_null=True)


def packed_daily_margins(build: FuelBuild) -> DataFrame:
    return ts.pack_series(build.daily_margins, ["market", "series_key"], "obs_date", "value", empty_if_all_null=True)


def packed_retail(build: FuelBuild) -> DataFrame:
    return ts.pack_series(
        build.retail_prices, ["cc", "fuel", "tax", "label", "region", "focus", "currency"], "week_start", "value"
    )


def packed_regional(build: FuelBuild) -> DataFrame:
    return ts.pack_series(build.regional_prices, ["code", "fuel", "label", "geo", "currency"], "week_start", "value")


def _margin_entries(build: FuelBuild, packed: DataFrame, with_of: bool) -> DataFrame:
    defs = F.broadcast(margin_series_defs(build.spark))
    j = packed.join(defs, "series_key", "left")
    cols = [
        F.col("market"),
        F.col("series_key").alias("key"),
        F.col("label"),
        F.col("kind"),
        F.col("market").alias("region"),
        F.col("unit"),
    ]
    if with_of:
        cols.append(F.col("of"))
    cols.append(F.col("values"))
    return j.select("*", F.col("ord").alias("_ord")).transform(
        lambda d: publish.make_body("", d, cols, ["market", "_ord"])
    )


def weekly_margins_document(build: FuelBuild, packed: DataFrame | None = None) -> publish.Document:
    header = publish.make_header(
        WEEKLY_MARGINS, build.week_axis, "week_start", "weeks",
        _meta(build, WEEKLY_MARGINS, MARGIN_FORMULAE),
    )
    body = _margin_entries(build, packed or packed_weekly_margins(build), False).withColumn("document", F.lit(WEEKLY_MARGINS))
    return publish.Document(WEEKLY_MARGINS, header, body)


def daily_margins_document(build: FuelBuild, packed: DataFrame | None = None) -> publish.Document:
    header = publish.make_header(
        DAILY_MARGINS, build.day_axis, "obs_date", "days",
        _meta(build, DAILY_MARGINS, MARGIN_FORMULAE, "days are observation dates, not calendar days"),
    )
    body = _margin_entries(build, packed or packed_daily_margins(build), True).withColumn("document", F.lit(DAILY_MARGINS))
    return publish.Document(DAILY_MARGINS, header, body)


def retail_document(build: FuelBuild, packed: DataFrame | None = None) -> publish.Document:
    header = publish.make_header(
        RETAIL_PRICES, build.week_axis, "week_start", "weeks",
        _meta(build, RETAIL_PRICES, None, "values in native currency per litre"),
    )
    cols = ["cc", "label", "region", "focus", "fuel", "tax", "currency", "values"]
    body = publish.make_body(RETAIL_PRICES, packed or packed_retail(build), [F.col(c) for c in cols], ["cc", "fuel", "tax"])
    return publish.Document(RETAIL_PRICES, header, body)


def exchange_rates_document(build: FuelBuild) -> publish.Document:
    header = publish.make_header(
        EXCHANGE_RATES, build.week_axis, "week_start", "weeks",
        _meta(build, EXCHANGE_RATES, None, "units of currency per 1 EUR, rate on or before each Monday"),
    )
    packed = publish.pack_rates(build.exchange_rates_weekly, PUBLISHED_CURRENCIES)
    body = publish.make_body(EXCHANGE_RATES, packed, [F.col("currency"), F.col("rates")], ["currency"])
    return publish.Document(EXCHANGE_RATES, header, body)


def regional_document(build: FuelBuild, packed: DataFrame | None = None) -> publish.Document:
    header = publish.make_header(
        REGIONAL_PRICES, build.week_axis, "week_start", "weeks",
        _meta(build, REGIONAL_PRICES, None, "USD per litre"),
    )
    cols = ["code", "label", "geo", "fuel", "currency", "values"]
    body = publish.make_body(REGIONAL_PRICES, packed or packed_regional(build), [F.col(c) for c in cols], ["fuel", "code"])
    return publish.Document(REGIONAL_PRICES, header, body)


def write_stamps(runs: DataFrame, path: str) -> None:
    """The headers that the documents of every run get, without their axes, as one
    folder per run and document. ``runs``: run_id, generated and strict."""
    stamps = [
        F.struct(F.lit(name).alias("document"), publish.header_line(F.lit(name), publish.meta_struct(F.col("generated"), ~F.col("strict"), sources)).alias("line"))
        for name, sources in SOURCES.items()
    ]
    runs.select("run_id", F.inline(F.array(*stamps))).write.partitionBy("run_id", "document").text(path)


def read_stamps(spark: SparkSession, path: str) -> DataFrame:
    """What :func:`write_stamps` has stored: run_id, document, synthetic."""
    header = F.from_json("value", publish.HEADER_SCHEMA)
    return spark.read.text(path).select(F.col("run_id").cast("long").alias("run_id"), "document", header["meta"]["synthetic"].alias("synthetic"))


def all_documents(build: FuelBuild) -> list[publish.Document]:
    """The five documents, ready to be written. Numbering and ordering the series of a
    document read its arrays several times, so the arrays are computed once and stored."""
    return [
        weekly_margins_document(build, store_once(packed_weekly_margins(build), "packed")),
        daily_margins_document(build, store_once(packed_daily_margins(build), "packed")),
        retail_document(build, store_once(packed_retail(build), "packed")),
        exchange_rates_document(build),
        regional_document(build, store_once(packed_regional(build), "packed")),
    ]
