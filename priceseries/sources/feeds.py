"""Landed rows of paged price feeds to typed, current observations.

A fetch run lands the rows of one or more pages of a feed as a batch. Rows
can be landed twice, landed late, or restated with another value in a later
batch; a few carry a malformed period or no usable value. This module turns
them into:

* clean observations (every qualifying row, repeats kept) for the duplicate
  checks,
* quarantined rows (malformed periods) for diagnosis,
* current observations: one row per series and date, the latest landing
  winning,
* a page audit of every landing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceseries.config import DEFAULT_SETTINGS, FEED_PAGE_SIZE
from priceseries.functions.columns import is_iso_date_text, iso_date, monday_of, parse_decimal

FEED_COLUMNS = ("series", "period", "value", "units", "feed", "batch_id", "page_no", "landed_at")

OBSERVATION_COLUMNS = ("series", "feed", "obs_date", "value", "batch_id", "landed_at", "n_rows")


def clean_observations(feed_rows: DataFrame, start_week: _dt.date = DEFAULT_SETTINGS.start_week) -> DataFrame:
    """Every landed row with a strict YYYY-MM-DD period on or after
    ``start_week`` and a numeric value, typed. Repeated rows stay repeated.

    Columns: series, feed, batch_id, landed_at, obs_date, value.

    The parsed texts are generated as a row, so that each is parsed once: as plain
    columns they would be parsed again for every condition on them.
    """
    parsed = F.struct(iso_date("period").alias("obs_date"), parse_decimal("value").alias("value"))
    typed = feed_rows.select("series", "feed", "batch_id", "landed_at", F.inline(F.array(parsed)))
    return typed.where(
        F.col("obs_date").isNotNull() & (F.col("obs_date") >= F.lit(start_week)) & F.col("value").isNotNull()
    )


def quarantine_feed_rows(feed_rows: DataFrame) -> DataFrame:
    """Landed rows whose period is not a valid YYYY-MM-DD date, unchanged, with
    ``reason = 'bad_period'``. Repeats are kept."""
    return feed_rows.where(~is_iso_date_text("period")).select(
        *FEED_COLUMNS, F.lit("bad_period").alias("reason")
    )


def latest_landing(observations: DataFrame, keys=("series", "obs_date")) -> DataFrame:
    """One row per key: the latest ``landed_at`` wins, then the larger
    ``batch_id``, then the larger value. ``n_rows`` counts every row of the key.

    The winner is a ``max`` over an ordered struct, for which rows must be
    sorted. They first go to the task of their series and quarter, as most
    observations land once or twice and sorting them before as well would save
    little. No quarter of a series is large, and its weeks stay together, so
    later means over a week are mostly complete within a task. Dates are
    sorted first, as they differ sooner than the names of series.

    The input may also be previously resolved observations carrying ``n_rows``;
    counts then add up, which makes the operator an associative merge.
    """
    n = F.col("n_rows") if "n_rows" in observations.columns else F.lit(1).cast("bigint")
    quarter = F.floor(F.unix_date(monday_of("obs_date")) / (13 * 7))
    near = observations.withColumn("_quarter", quarter).repartition("series", "_quarter")
    resolved = near.groupBy(*sorted(keys, key=lambda k: k != "obs_date"), "_quarter").agg(
        F.max(F.struct("landed_at", "batch_id", "value", "feed")).alias("w"),
        F.sum(n).alias("n_rows"),
    )
    return resolved.select(
        "series",
        F.col("w.feed").alias("feed"),
        "obs_date",
        F.col("w.value").alias("value"),
        F.col("w.batch_id").alias("batch_id"),
        F.col("w.landed_at").alias("landed_at"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def ingest_feed_observations(feed_rows: DataFrame, start_week: _dt.date = DEFAULT_SETTINGS.start_week) -> DataFrame:
    """Current observations of all feeds: one row per (series, obs_date)."""
    return latest_landing(clean_observations(feed_rows, start_week))


def audit_feed_pages(feed_rows: DataFrame, page_size: int = FEED_PAGE_SIZE) -> DataFrame:
    """Completeness audit per (feed, batch_id).

    pages: distinct page numbers; rows: landed rows (repeats counted);
    last_page and its row count; complete: the last page is short;
    gap: the pages are not numbered 1..last_page without holes.
    Page counts are pre-aggregated per (feed, batch, page) so the second
    aggregation sees one row per page.
    """
    per_page = feed_rows.groupBy("feed", "batch_id", "page_no").agg(F.count(F.lit(1)).alias("n"))
    per_batch = per_page.groupBy("feed", "batch_id").agg(
        F.count("page_no").alias("pages"),
        F.sum("n").alias("rows"),
        F.max("page_no").alias("last_page"),
        F.max_by("n", "page_no").alias("last_page_rows"),
        F.min("page_no").alias("first_page"),
    )
    return per_batch.select(
        "feed",
        "batch_id",
        F.col("pages").cast("bigint").alias("pages"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("last_page").cast("int").alias("last_page"),
        F.col("last_page_rows").cast("bigint").alias("last_page_rows"),
        (F.col("last_page_rows") < F.lit(page_size)).alias("complete"),
        (~((F.col("first_page") == 1) & (F.col("pages") == F.col("last_page")))).alias("gap"),
    )
