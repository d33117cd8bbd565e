"""Axes, weekly means, as-of lookups and calendar windows.

Axes are small by construction: a week axis holds one row per Monday between
two dates and a day axis one row per observed calendar day, so their size is
bounded by the date span (about 52 and 365 rows a year), never by the number
of observations. That bound is what makes broadcasting them safe. Fact rows
are always aggregated by their keys before they meet an axis.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceseries.functions.columns import exact_mean, monday_of, summable

NO_SURVEY_WEEK = _dt.date(1900, 1, 1)


def weekly_mean(df: DataFrame, keys, value: str, out: str = "value", date_col: str = "obs_date") -> DataFrame:
    """Plain mean per ISO week and keys, with no coverage floor.

    One row per (keys, week_start) holding at least one row: ``out`` is the
    arithmetic mean and ``n_obs`` the row count.
    """
    keys = list(keys)
    return df.groupBy(*keys, monday_of(date_col).alias("week_start")).agg(
        exact_mean(value).alias(out), F.count(value).alias("n_obs")
    )


def covered_weekly_mean(
    df: DataFrame, keys, value: str, min_obs: int, out: str = "value", date_col: str = "obs_date"
) -> DataFrame:
    """Weekly mean that is NULL where the week holds fewer than ``min_obs``
    non-NULL observations; ``n_obs`` keeps the count either way."""
    weekly = weekly_mean(df, keys, value, "_mean", date_col)
    return weekly.select(
        *keys,
        "week_start",
        F.when(F.col("n_obs") >= F.lit(min_obs), F.col("_mean")).alias(out),
        F.col("n_obs").cast("bigint").alias("n_obs"),
    )


def week_calendar(
    spark,
    survey_weeks: DataFrame,
    start_week: _dt.date,
    built_on: _dt.date,
) -> DataFrame:
    """Dense Mondays from ``start_week`` to ``greatest(B - 7, least(S, B))``.

    ``B`` is the Monday of ``built_on``; ``S`` the latest week in
    ``survey_weeks`` (a one-column frame of week_start), or 1900-01-01 when
    there is none. Only surveys bound the axis. Empty when the upper bound
    falls before ``start_week``.
    """
    build_week = built_on - _dt.timedelta(days=built_on.weekday())
    latest = survey_weeks.agg(F.max("week_start").alias("s"))
    hi = F.greatest(
        F.lit(build_week - _dt.timedelta(days=7)),
        F.least(F.coalesce(F.col("s"), F.lit(NO_SURVEY_WEEK)), F.lit(build_week)),
    )
    bounds = latest.select(F.lit(start_week).alias("lo"), hi.alias("hi"))
    return bounds.select(
        F.explode(
            F.when(
                F.col("lo") <= F.col("hi"),
                F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 7 DAYS")),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("week_start")
    )


def observation_axis(date_frames, start: _dt.date, date_col: str = "obs_date") -> DataFrame:
    """Distinct dates present in any of the frames, from ``start`` on; no
    padding for weekends or holidays and no upper bound."""
    dates = None
    for frame in date_frames:
        part = frame.select(F.col(date_col).alias("obs_date"))
        dates = part if dates is None else dates.unionByName(part)
    return dates.where(F.col("obs_date") >= F.lit(start)).distinct()


def align_to_axis(points: DataFrame, axis: DataFrame, series: DataFrame, keys, axis_col: str) -> DataFrame:
    """Every series times every axis point, values left-joined.

    ``series`` lists the series keys (declared or observed), ``axis`` one
    column ``axis_col``. Gaps become NULL rows; points off the axis drop. The
    axis is bounded by its date span and is broadcast.

    The grid of all series and dates is never a side of a join, where it could
    be shuffled or broadcast as a whole: the points of a series are gathered in
    one array, and the dates it lacks are added there.
    """
    keys = list(keys)
    payload = [f for f in points.schema.fields if f.name not in (*keys, axis_col)]
    on_axis = points.join(F.broadcast(axis.select(axis_col)), axis_col, "left_semi")
    gathered = on_axis.groupBy(*keys).agg(F.collect_list(F.struct(axis_col, *[f.name for f in payload])).alias("_points"))
    dates = axis.agg(F.collect_list(axis_col).alias("_dates"))
    no_values = [F.lit(None).cast(f.dataType).alias(f.name) for f in payload]
    held = F.coalesce("_points", F.array().cast(gathered.schema["_points"].dataType))
    missing = F.array_except("_dates", held[axis_col])
    gaps = F.transform(missing, lambda date: F.struct(date.alias(axis_col), *no_values))
    filled = series.select(*keys).join(gathered, keys, "left").crossJoin(F.broadcast(dates))
    return filled.select(*keys, F.inline(F.concat(held, gaps)))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by,
    left_on: str,
    right_on: str,
    payload,
    right_bucket=None,
) -> DataFrame:
    """Backward, inclusive, inner as-of join without tolerance.

    For every ``left`` row, the ``right`` row of the same ``by`` keys with the
    greatest ``right_on`` <= ``left_on``; left rows without one drop. The
    matched ``right_on`` and the ``payload`` columns are appended.

    Both sides are unioned and a running ``last(..., ignorenulls)`` per ``by``
    key carries the latest right row forward; right rows sort before left rows
    on the same date, which makes the match inclusive. When the left dates lie
    on a known grid, ``right_bucket`` maps a right date to the first left date
    it can match (for a Monday axis: the Monday on or after it); the right side
    is then reduced to its last row per bucket before the window, so the
    window sees at most one right row per left date.
    """
    by = list(by)
    payload = list(payload)
    right_cols = [right_on] + [c for c in payload if c != right_on]
    r = right.select(*by, *right_cols)
    if right_bucket is not None:
        r = (
            r.groupBy(*by, right_bucket(F.col(right_on)).alias("_b"))
            .agg(F.max_by(F.struct(*right_cols), F.col(right_on)).alias("_p"))
            .select(*by, *[F.col(f"_p.{c}").alias(c) for c in right_cols])
        )
    l_side = left.select(
        *left.columns, F.col(left_on).alias("_k"), F.lit(1).alias("_side")
    )
    r_side = r.select(
        *by,
        F.col(right_on).alias("_k"),
        F.lit(0).alias("_side"),
        F.struct(*right_cols).alias("_p"),
    )
    unioned = l_side.unionByName(r_side, allowMissingColumns=True)
    w = Window.partitionBy(*by).orderBy("_k", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = unioned.withColumn("_m", F.last("_p", ignorenulls=True).over(w))
    return carried.where((F.col("_side") == 1) & F.col("_m").isNotNull()).select(
        *left.columns, *[F.col(f"_m.{c}").alias(c) for c in right_cols if c not in left.columns]
    )


def monday_on_or_after(c: Column) -> Column:
    """The first Monday on or after a date: the first weekly axis point a
    rate of that date can serve."""
    return F.trunc(F.date_add(c, 6), "week")


def trailing_mean(
    df: DataFrame, keys, value: str, date_col: str, days: int, min_obs: int, out: str = "value"
) -> DataFrame:
    """Unweighted mean over ``days`` calendar days ending at each row's date
    (a RANGE frame on the day number, not a count of rows). NULL where the
    frame holds fewer than ``min_obs`` non-NULL values; ``n_obs`` is the count.
    A row whose own value is NULL can still get a mean.

    The window is partitioned by the series keys, so one partition holds one
    series' days; its size grows with the date span, not with the data.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(date_col))).rangeBetween(-(days - 1), 0)
    exact = summable(value)
    n = F.count(F.col(value)).over(w)
    mean = F.when(F.count(exact).over(w) == n, (F.sum(exact).over(w) / n).cast("double")).otherwise(
        F.avg(F.col(value)).over(w)
    )
    return df.select(
        "*",
        F.when(n >= F.lit(min_obs), mean).alias(out),
        n.cast("bigint").alias("n_obs"),
    )


def range_aggregate(anchors: DataFrame, points: DataFrame, keys, date_col: str, value: str, days: int) -> DataFrame:
    """Mean and count of non-NULL point values in ``(d - days, d]`` for every
    anchor date ``d``, computed without a window function.

    Each point counts for the ``days`` dates whose range covers it: a bounded
    fan-out of ``days`` per point, with no join. Nothing is shuffled where each
    series is in one task already. Columns: keys, date, mean_value, n_obs (0 and
    NULL mean when nothing is covered).
    """
    keys = list(keys)
    # A NULL key or date covers nothing, not even itself.
    named = reduce(and_, [F.col(c).isNotNull() for c in (*keys, date_col)])
    rows = points.select(*keys, date_col, F.when(named, F.col(value)).alias("_v"), F.lit(int(anchors is points)).alias("_anchors"))
    if anchors is not points:
        no_value = F.lit(None).cast(rows.schema["_v"].dataType)
        rows = rows.where("_v IS NOT NULL").unionByName(anchors.select(*keys, date_col, no_value.alias("_v"), F.lit(1).alias("_anchors")))
    later = F.explode(F.sequence(F.lit(0), F.when(F.col("_v").isNull(), 0).otherwise(days - 1)))
    covered = rows.withColumn("_exact", summable("_v")).select("*", later.alias("_later")).select(
        *keys,
        F.date_add(date_col, F.col("_later")).alias(date_col),
        "_v",
        "_exact",
        F.when(F.col("_later") == 0, F.col("_anchors")).otherwise(0).alias("_anchors"),
    )
    sums = covered.groupBy(*keys, date_col).agg(
        exact_mean("_v", F.col("_exact")).alias("mean_value"), F.count("_v").alias("n_obs"), F.sum("_anchors").cast("int").alias("_anchors")
    )
    # A repeated anchor keeps its rows.
    return sums.where("_anchors > 0").select(
        *keys, date_col, "mean_value", "n_obs", F.explode(F.sequence(F.lit(1), F.col("_anchors"))).alias("_anchor")
    ).drop("_anchor")


def axis_steps(axis: DataFrame, date_col: str, prev_col: str) -> DataFrame:
    """Each axis date with its predecessor and the step in days (NULL for the
    first), ordered by date. An axis is bounded by its date span, so one
    ordered window over it is cheap."""
    w = Window.orderBy(date_col)
    stepped = axis.select(F.col(date_col), F.lag(date_col).over(w).alias(prev_col))
    return stepped.select(
        date_col, prev_col, F.datediff(F.col(date_col), F.col(prev_col)).cast("int").alias("step_days")
    )


def pivot_legs(df: DataFrame, keys, leg_col: str, value: str, legs) -> DataFrame:
    """One row per key with one column per declared leg, by filtered MAX."""
    keys = list(keys)
    return df.groupBy(*keys).agg(*[F.max(F.when(F.col(leg_col) == leg, F.col(value))).alias(name) for leg, name in legs])


def pack_series(aligned: DataFrame, keys, order_col: str, value: str, empty_if_all_null: bool = False) -> DataFrame:
    """Date-ordered array per series with NULL elements kept in place.

    Values are collected as (date, value) structs, which are never NULL, so
    ``collect_list`` keeps the gaps; the array is then sorted by date and the
    values extracted. With ``empty_if_all_null`` a series without any value
    packs to an empty array. Each group holds one series' axis points.
    """
    keys = list(keys)
    packed = aligned.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("d"), F.col(value).alias("v")))).alias("_a"),
        F.count(F.col(value)).alias("_nn"),
    )
    values = F.col("_a")["v"]
    if empty_if_all_null:
        values = F.when(F.col("_nn") == 0, F.array().cast("array<double>")).otherwise(values)
    return packed.select(*keys, values.alias("values"))
