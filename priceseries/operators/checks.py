"""Data-quality checks.

A check returns a DataFrame of violations (empty means passed); it never
raises inside a plan, so a check cannot be pruned away by the optimizer. The
build gates on a small report assembled from the violation frames. Every
check treats NULL and empty input as failure where the rule says so.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceseries.functions.columns import monday_of


def _iso(c):
    return F.date_format(c, "yyyy-MM-dd")


def check_week_axis(axis: DataFrame, built_on: _dt.date) -> DataFrame:
    """V1b empty axis, V1e axis end outside [B - 7, B], V1 steps other than 7 days.
    Columns: check, week_start, detail."""
    from priceseries.operators.timeseries import axis_steps

    build_week = built_on - _dt.timedelta(days=built_on.weekday())
    stats = axis.agg(F.count(F.lit(1)).alias("n"), F.max("week_start").alias("last"))
    empty = stats.where(F.col("n") == 0).select(
        F.lit("V1b").alias("check"), F.lit(None).cast("date").alias("week_start"), F.lit("week axis is empty").alias("detail")
    )
    bounds = stats.where(
        (F.col("n") > 0)
        & ((F.col("last") > F.lit(build_week)) | (F.col("last") < F.lit(build_week - _dt.timedelta(days=7))))
    ).select(
        F.lit("V1e").alias("check"),
        F.col("last").alias("week_start"),
        F.concat(F.lit("axis ends "), _iso(F.col("last")), F.lit(", build week "), F.lit(build_week.isoformat())).alias("detail"),
    )
    steps = axis_steps(axis, "week_start", "prev_week").where(F.col("step_days") != 7).select(
        F.lit("V1").alias("check"),
        "week_start",
        F.concat(F.lit("step of "), F.col("step_days").cast("string"), F.lit(" days from "), _iso(F.col("prev_week"))).alias("detail"),
    )
    return empty.unionByName(bounds).unionByName(steps)


def check_not_empty(df: DataFrame, check: str, what: str) -> DataFrame:
    """One row when ``df`` has no rows."""
    return df.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0).select(
        F.lit(check).alias("check"), F.lit(f"{what} is empty").alias("detail")
    )


def check_build_meta(build_runs: DataFrame) -> DataFrame:
    """V1d per run without both min_week_obs and built_on: check, run_id, missing."""
    missing = F.when(F.col("min_week_obs").isNull(), F.lit("min_week_obs")).when(F.col("built_on").isNull(), F.lit("built_on"))
    return build_runs.select(F.lit("V1d").alias("check"), "run_id", missing.alias("missing")).where(F.col("missing").isNotNull())


def check_unique(df: DataFrame, keys, check: str) -> DataFrame:
    """Keys held by more than one row: check, keys..., n."""
    keys = list(keys)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(check).alias("check"), *keys, "n")
    )


def check_spot_unique(clean_spot: DataFrame) -> DataFrame:
    """V2a: raw spot rows repeating on (series, obs_date).

    The days of a week are counted side by side, so a series has one row a week to
    shuffle and not one a day."""
    weekday = F.coalesce(F.weekday("obs_date"), F.lit(0))  # 0 is Monday
    weeks = clean_spot.groupBy("series", monday_of("obs_date").alias("_week")).agg(*[F.count_if(weekday == i).alias(f"_{i}") for i in range(7)])
    days = F.array(*[F.struct(F.date_add("_week", i).alias("obs_date"), F.col(f"_{i}").alias("n")) for i in range(7)])
    return weeks.select(F.lit("V2a").alias("check"), "series", F.inline(days)).where("n > 1")


def check_survey_unique(bulletin_prices: DataFrame, us_retail_raw: DataFrame) -> DataFrame:
    """V2b: bulletin rows of one edition repeating on (week, cc, fuel, tax);
    V2c: nationwide rows repeating on (week, fuel). Columns: check, key_text, n."""
    eu = bulletin_prices.select(
        F.concat_ws("|", "file", _iso(monday_of("obs_date")), "cc", "fuel", "tax").alias("key_text")
    )
    us = us_retail_raw.select(F.concat_ws("|", _iso(F.col("week_start")), "fuel").alias("key_text"))
    return check_unique(eu, ["key_text"], "V2b").unionByName(check_unique(us, ["key_text"], "V2c"))


def check_members_present(bulletin_prices: DataFrame, members: DataFrame, fuel: str = "diesel", tax: str = "with") -> DataFrame:
    """V3: members without a price in the latest week of the slice; one row
    with NULL week and cc when the slice is empty. Columns: check, week_start, cc."""
    slice_ = bulletin_prices.where((F.col("fuel") == fuel) & (F.col("tax") == tax)).select(
        "cc", monday_of("obs_date").alias("week_start")
    )
    latest = slice_.agg(F.max("week_start").alias("w"))
    in_latest = slice_.join(latest, slice_["week_start"] == latest["w"], "inner").select("cc").distinct()
    absent = (
        F.broadcast(members.select("cc"))
        .join(in_latest, "cc", "left_anti")
        .crossJoin(latest.where(F.col("w").isNotNull()))
        .select(F.lit("V3").alias("check"), F.col("w").alias("week_start"), "cc")
    )
    none = latest.where(F.col("w").isNull()).select(
        F.lit("V3").alias("check"), F.lit(None).cast("date").alias("week_start"), F.lit(None).cast("string").alias("cc")
    )
    return absent.unionByName(none)


def check_range(df: DataFrame, check: str, key_col: str, date_col: str, value_col: str, lo: float, hi: float) -> DataFrame:
    """Non-NULL values outside [lo, hi]: check, key_text, week_start, value."""
    v = F.col(value_col)
    return df.where(v.isNotNull() & ~v.between(lo, hi)).select(
        F.lit(check).alias("check"), F.col(key_col).alias("key_text"), F.col(date_col).alias("week_start"), v.alias("value")
    )


def check_grid_complete(axis: DataFrame, rates_weekly: DataFrame, currencies=("USD", "SEK")) -> DataFrame:
    """V6: axis weeks times currencies without a non-NULL rate."""
    spark = axis.sparkSession
    ccy = spark.createDataFrame([(c,) for c in currencies], "currency string")
    grid = axis.select("week_start").crossJoin(F.broadcast(ccy))
    have = rates_weekly.where(F.col("per_eur").isNotNull()).select("week_start", "currency")
    return grid.join(have, ["week_start", "currency"], "left_anti").select(F.lit("V6").alias("check"), "week_start", "currency")


def check_fresh(last: DataFrame, reference, check: str, max_days: int) -> DataFrame:
    """One row when ``reference`` lies more than ``max_days`` after the
    one-row ``last`` date (column ``last_date``), or there is none."""
    lag = F.datediff(reference, F.col("last_date"))
    return last.where(F.col("last_date").isNull() | (lag > max_days)).select(
        F.lit(check).alias("check"), "last_date", lag.cast("int").alias("lag_days")
    )


def check_leg_coverage(pivot_weekly_legs: DataFrame, spot_legs: DataFrame, min_obs: int, leg_columns) -> DataFrame:
    """V13: a non-NULL weekly leg whose recount of daily rows in
    [week_start, week_start + 6] is below ``min_obs``."""
    legs = pivot_weekly_legs.select(
        "market",
        "week_start",
        F.inline(F.array(*[F.struct(F.lit(leg).alias("leg"), F.col(col).alias("v")) for leg, col in leg_columns])),
    ).where(F.col("v").isNotNull())
    recount = spot_legs.where(F.col("value").isNotNull()).groupBy(
        "market", "leg", monday_of("obs_date").alias("week_start")
    ).agg(F.count(F.lit(1)).alias("n_obs"))
    joined = legs.join(recount, ["market", "leg", "week_start"], "left")
    n = F.coalesce(F.col("n_obs"), F.lit(0)).cast("bigint")
    return joined.where(n < min_obs).select(F.lit("V13").alias("check"), "market", "leg", "week_start", n.alias("n_obs"))


def check_trailing_mean(trailing: DataFrame, recount: DataFrame, min_obs: int, tolerance: float = 1e-9) -> DataFrame:
    """V14: compare published averages with an independent recount.

    ``trailing``: market, series_key (with _ma7), obs_date, usd_per_bbl.
    ``recount``: market, series_key, obs_date, mean_usd_per_bbl, n_obs.
    Kinds: orphan, missing, thin, off. A day has one violation at most.

    Both are put below each other and not joined: where each holds a market in one
    task, nothing is shuffled.
    """
    key = ["market", "series_key", "obs_date"]
    t = trailing.select("market", F.regexp_replace("series_key", "_ma7$", "").alias("series_key"), "obs_date", F.col("usd_per_bbl").alias("avg"), F.lit(1).alias("_t"))
    r = recount.select(*key, "mean_usd_per_bbl", "n_obs", F.lit(1).alias("_r"))
    days = t.unionByName(r, allowMissingColumns=True).groupBy(*key).agg(
        F.count("_t").alias("_t"),
        F.count("_r").alias("_r"),
        F.count("avg").alias("_avgs"),
        F.min("avg").alias("_low"),
        F.max("avg").alias("_high"),
        F.max("mean_usd_per_bbl").alias("_mean"),
        F.coalesce(F.max("n_obs"), F.lit(0)).alias("_n"),
    )
    covered = F.col("_n") >= min_obs
    kind = (
        F.when(F.col("_r") == 0, F.lit("orphan"))
        .when(covered & ((F.col("_t") == 0) | (F.col("_avgs") < F.col("_t"))), F.lit("missing"))
        .when(~covered & (F.col("_avgs") > 0), F.lit("thin"))
        .when((F.col("_high") - F.col("_mean") > tolerance) | (F.col("_mean") - F.col("_low") > tolerance), F.lit("off"))
    )
    return days.select(
        F.lit("V14").alias("check"), "market", F.concat("series_key", F.lit("_ma7")).alias("series_key"), "obs_date", kind.alias("kind")
    ).where(F.col("kind").isNotNull())


def check_day_axis_unique(day_axis: DataFrame) -> DataFrame:
    """V15: dates held more than once by the day axis."""
    return check_unique(day_axis, ["obs_date"], "V15")


def check_schema(tables: dict, required_tables, required_columns: dict) -> DataFrame:
    """V1a: required tables missing from ``tables`` (name -> DataFrame or None)
    and required columns missing from a table's schema. Runs on schemas only.
    Columns: check, object, missing."""
    rows = []
    for name in required_tables:
        df = tables.get(name)
        if df is None:
            rows.append(("V1a", name, "table"))
            continue
        for col in required_columns.get(name, ()):
            if col not in df.columns:
                rows.append(("V1a", name, col))
    return rows


def summarise_violations(violations: DataFrame, key, n: int = 5, order=None, buckets: int = 64) -> DataFrame:
    """One row per check with violations: check, n_violations, first_keys (up
    to ``n`` keys in ascending order, joined by ', ').

    A broken build can hold millions of violations of one check, so the first
    keys come from a two-step top-n: the top ``n`` per (check, hash bucket of
    the key) first, then the top ``n`` of those few per check. No task ever
    sorts all violations of a check.
    """
    from pyspark.sql import Window

    order_cols = list(order or [])
    keyed = violations.select("check", key.alias("_key"), *order_cols)
    sort_cols = order_cols + ["_key"] if order_cols else ["_key"]
    bucket = F.pmod(F.xxhash64("_key"), F.lit(buckets))
    w1 = Window.partitionBy("check", "_bucket").orderBy(*sort_cols)
    local = keyed.withColumn("_bucket", bucket).withColumn("_rn", F.row_number().over(w1)).where(F.col("_rn") <= n)
    w2 = Window.partitionBy("check").orderBy(*sort_cols)
    firsts = (
        local.select("check", "_key", F.row_number().over(w2).alias("_rn"))
        .where(F.col("_rn") <= n)
        .groupBy("check")
        .agg(F.sort_array(F.collect_list(F.struct("_rn", "_key"))).alias("_k"))
        .select("check", F.array_join(F.transform("_k", lambda e: e["_key"]), ", ").alias("first_keys"))
    )
    counts = keyed.groupBy("check").agg(F.count(F.lit(1)).alias("n_violations"))
    return counts.join(firsts, "check").select("check", "n_violations", "first_keys")
