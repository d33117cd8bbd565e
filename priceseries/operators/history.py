"""Revisions and late landings of feed observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceseries.operators.timeseries import asof_join


def revision_log(clean: DataFrame) -> DataFrame:
    """Every restatement of an observation by a later landing.

    ``clean``: qualifying rows (series, obs_date, batch_id, landed_at, value).
    Repeats are removed, rows of a key are ordered by (landed_at, batch_id,
    value), and each consecutive pair with different values is one revision.
    Windows are partitioned by (series, obs_date): a partition holds the
    landings of one observation, however many rows the series has overall.
    """
    distinct = clean.select("series", "obs_date", "landed_at", "batch_id", "value").distinct()
    w = Window.partitionBy("series", "obs_date").orderBy("landed_at", "batch_id", "value")
    paired = distinct.select(
        "series",
        "obs_date",
        F.lag("value").over(w).alias("old_value"),
        F.col("value").alias("new_value"),
        F.lag("batch_id").over(w).alias("old_batch_id"),
        F.col("batch_id").alias("new_batch_id"),
    )
    return paired.where(F.col("old_value").isNotNull() & (F.col("old_value") != F.col("new_value"))).select(
        "series",
        "obs_date",
        "old_value",
        "new_value",
        "old_batch_id",
        "new_batch_id",
        (F.col("new_value") - F.col("old_value")).alias("change"),
    )


def first_run_after(clean: DataFrame) -> DataFrame:
    """Per (feed, obs_date) the first landing of that feed on a later day:
    feed, obs_date, first_run_at.

    Landings are few (one per fetch run), so they are reduced to the earliest
    landing per (feed, day) and matched to observation dates with a forward
    as-of join, expressed as a backward one on negated day numbers.
    """
    runs = clean.groupBy("feed", F.to_date("landed_at").alias("run_day")).agg(F.min("landed_at").alias("first_run_at"))
    right = runs.select("feed", (-F.unix_date("run_day")).alias("run_key"), "first_run_at")
    left = clean.select("feed", "obs_date").distinct().withColumn("obs_key", -F.unix_date("obs_date") - 1)
    matched = asof_join(left, right, ["feed"], "obs_key", "run_key", ["first_run_at"])
    return matched.select("feed", "obs_date", "first_run_at")


def late_arrivals(clean: DataFrame) -> DataFrame:
    """Landings that came after the first fetch run following the observation
    date, counted per feed and delay in whole weeks.

    Columns: feed, delay_weeks, n_rows (late landed rows, repeats removed),
    n_series, first_obs_date, last_obs_date.

    The first runs have one row per feed and date, bounded by the date span, and are
    broadcast. So only late rows are shuffled and compared to remove repeats.
    """
    rows = clean.select("series", "feed", "obs_date", "batch_id", "landed_at", "value")
    first = F.broadcast(first_run_after(clean))
    late = rows.join(first, ["feed", "obs_date"], "inner").where(F.col("landed_at") > F.col("first_run_at")).distinct()
    delay = F.floor(F.datediff(F.to_date("landed_at"), F.to_date("first_run_at")) / 7).cast("int")
    return late.groupBy("feed", delay.alias("delay_weeks")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("series").alias("n_series"),
        F.min("obs_date").alias("first_obs_date"),
        F.max("obs_date").alias("last_obs_date"),
    )
