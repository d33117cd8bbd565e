"""Studies of price series: how pump prices follow crude, how long margins stay on one
side of a breakeven, and how far prices lie apart between countries and areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceseries.config import GALLONS_PER_BARREL
from priceseries.functions.columns import exact_mean, monday_of

# Prices and changes that differ by no more than this count as equal.
TOLERANCE = 1e-9


def _no_noise(change):
    """A difference, or 0 where it is within the tolerance."""
    return F.when(F.abs(change) <= TOLERANCE, F.lit(0.0)).otherwise(change)


def response_to_moves(crude: DataFrame, pump: DataFrame, lags: int = 12) -> DataFrame:
    """How far each pump series has moved some weeks after crude rose or fell.

    ``crude``: week_start and value (USD per barrel), ``pump``: series, week_start and
    value (USD per gallon), both without NULL values and with one value a week. Each
    weekly rise or fall of crude is one event; there is one a week at most, so events
    are broadcast. All weeks of a pump series are in one task, where each looks up the
    prices of the weeks after it; their number is bounded by the date span.
    Columns: series, direction, lag, n_weeks, crude_change, pump_change, pass_through.
    """
    before = crude.select(F.date_add("week_start", 7).alias("week_start"), F.col("value").alias("before"))
    change = F.col("value") - F.col("before")
    events = crude.join(before, "week_start").where(F.abs(change) > TOLERANCE).select(
        F.date_sub("week_start", 7).alias("week_start"),
        F.when(change > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
        change.alias("crude_change"),
    )
    in_time = Window.partitionBy("series").orderBy(F.unix_date("week_start"))
    later = [F.max("value").over(in_time.rangeBetween(7 * (lag + 1), 7 * (lag + 1))) for lag in range(lags + 1)]
    after = F.array(*[F.struct(F.lit(lag).alias("lag"), value.alias("later")) for lag, value in enumerate(later)])
    started = pump.withColumn("after", after).join(F.broadcast(events), "week_start")
    moves = started.select("series", "direction", "crude_change", "value", F.inline("after")).where("later IS NOT NULL")
    moves = moves.withColumn("pump_change", F.col("later") - F.col("value"))
    means = moves.groupBy("series", "direction", "lag").agg(
        F.count("*").alias("n_weeks"), exact_mean("crude_change").alias("crude_change"), _no_noise(exact_mean("pump_change")).alias("pump_change")
    )
    return means.withColumn("pass_through", F.col("pump_change") * GALLONS_PER_BARREL / F.col("crude_change"))


def stretches(classified: DataFrame) -> DataFrame:
    """Unbroken runs of weeks on one side of the breakeven (see
    :func:`priceseries.operators.views.classify_threshold`). A missing week ends a run.

    Within one side of a series, the week less its rank is the same for all weeks of a
    run and differs between runs. Columns: market, series_key, first_week, last_week,
    side, n_weeks, mean_diff, peak_diff, ongoing.
    """
    series = ["market", "series_key"]
    known = classified.where(F.col("side") != "none").withColumn("last_known", F.max("week_start").over(Window.partitionBy(*series)))
    rank = F.row_number().over(Window.partitionBy(*series, "side").orderBy("week_start"))
    runs = known.withColumn("run", F.date_sub("week_start", 7 * rank)).groupBy(*series, "side", "run")
    return runs.agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.count("*").alias("n_weeks"),
        exact_mean("diff").alias("mean_diff"),
        F.max_by("diff", F.struct(F.abs("diff"), "diff")).alias("peak_diff"),
        (F.max("week_start") == F.max("last_known")).alias("ongoing"),
    ).select(*series, "first_week", "last_week", "side", "n_weeks", "mean_diff", "peak_diff", "ongoing")


def compare_countries(prices: DataFrame, usd_rates: DataFrame, members: DataFrame) -> DataFrame:
    """Where each country's pump price stands: its rank among the members, its gap to
    the focus country, and the part of that gap that is tax.

    ``prices``: harmonised retail prices (week_start, cc, fuel, tax, value, currency),
    ``usd_rates``: week_start and per_eur. A week holds a few dozen countries, so
    ranking one looks at a short array. Columns: fuel, week_start, cc, price_eur,
    tax_eur, rnk, gap_eur, gap_tax_eur.
    """
    in_eur = F.when(F.col("currency") == "EUR", F.col("value")).otherwise(F.try_divide("value", "per_eur"))
    of_tax = [F.max(F.when(F.col("tax") == tax, F.col("eur"))).alias(tax) for tax in ("with", "wo")]
    priced = prices.join(usd_rates.select("week_start", "per_eur"), "week_start", "left").withColumn("eur", in_eur)
    priced = priced.groupBy("fuel", "week_start", "cc").agg(*of_tax).where(F.col("with").isNotNull())
    focus = members.where("is_focus").agg(F.min("cc").alias("focus"))
    week = Window.partitionBy("fuel", "week_start")
    is_member = F.col("cc") != "US"
    placed = priced.crossJoin(F.broadcast(focus)).select(
        "fuel", "week_start", "cc", F.col("with").alias("price_eur"), (F.col("with") - F.col("wo")).alias("tax_eur"), "focus"
    ).select(
        "*",
        F.collect_list(F.when(is_member, F.col("price_eur"))).over(week).alias("members"),
        *[F.max(F.when(F.col("cc") == F.col("focus"), F.col(c))).over(week).alias(f"focus_{c}") for c in ("price_eur", "tax_eur")],
    )
    dearer = F.filter("members", lambda price: price - F.col("price_eur") > TOLERANCE)
    return placed.select(
        "fuel", "week_start", "cc", "price_eur", "tax_eur",
        F.when(is_member, F.size(dearer) + 1).alias("rnk"),
        _no_noise(F.col("price_eur") - F.col("focus_price_eur")).alias("gap_eur"),
        _no_noise(F.col("tax_eur") - F.col("focus_tax_eur")).alias("gap_tax_eur"),
    )


def area_spread(areas: DataFrame) -> DataFrame:
    """The dearest and the cheapest area of each fuel and week. ``areas``: code, fuel,
    week_start, value and national. Of prices within the tolerance of an extreme the
    first code wins. Columns: fuel, week_start, n_areas, dearest, high, cheapest, low,
    spread, national."""
    week = Window.partitionBy("fuel", "week_start")
    priced = areas.where(F.col("value").isNotNull()).select("*", F.max("value").over(week).alias("high"), F.min("value").over(week).alias("low"))
    return priced.groupBy("fuel", "week_start").agg(
        F.count("*").alias("n_areas"),
        F.min(F.when(F.col("high") - F.col("value") <= TOLERANCE, F.col("code"))).alias("dearest"),
        F.max("high").alias("high"),
        F.min(F.when(F.col("value") - F.col("low") <= TOLERANCE, F.col("code"))).alias("cheapest"),
        F.min("low").alias("low"),
        _no_noise(F.max("high") - F.min("low")).alias("spread"),
        F.max("national").alias("national"),
    )


def early_mean_error(margins: DataFrame, days: int = 5) -> DataFrame:
    """How wrong a weekly mean would be after only its first days.

    ``margins``: market, series_key, obs_date and value, one row a day. Only weeks with
    a value on each of their first ``days`` days count. Columns: market, series_key,
    n_days (1 to ``days`` - 1), n_weeks, mean_abs_error, max_abs_error.
    """
    weekday = F.weekday("obs_date")  # 0 is Monday
    weeks = margins.where(F.col("value").isNotNull() & (weekday < days)).groupBy("market", "series_key", monday_of("obs_date").alias("week_start")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("obs_date", "value"))), lambda day: day["value"]).alias("values")
    ).where(F.size("values") == days)

    def mean_of_first(n):
        return F.reduce(F.slice("values", 1, n), F.lit(0.0), lambda total, x: total + x) / n

    errors = weeks.select("market", "series_key", "values", F.explode(F.sequence(F.lit(1), F.lit(days - 1))).alias("n_days"))
    errors = errors.withColumn("error", F.abs(_no_noise(mean_of_first(F.col("n_days")) - mean_of_first(F.lit(days)))))
    return errors.groupBy("market", "series_key", "n_days").agg(
        F.count("*").alias("n_weeks"), exact_mean("error").alias("mean_abs_error"), F.max("error").alias("max_abs_error")
    )


def reconcile_catalog(series_catalog: DataFrame, observations: DataFrame, today, stopped_after: int = 20) -> DataFrame:
    """Declared series against those with observations, by their exact ids: series,
    code, status ('undeclared', 'no_data', 'stopped' or 'current'), n_obs, last_date."""
    delivered = observations.groupBy("series").agg(F.count("*").alias("n"), F.max("obs_date").alias("last_date"))
    declared = series_catalog.select("series", "code", F.lit(True).alias("declared"))
    status = (
        F.when(F.col("declared").isNull(), F.lit("undeclared"))
        .when(F.col("n").isNull(), F.lit("no_data"))
        .when(F.datediff(F.lit(today), "last_date") > stopped_after, F.lit("stopped"))
        .otherwise(F.lit("current"))
    )
    return declared.join(delivered, "series", "full_outer").select(
        "series", "code", status.alias("status"), F.coalesce("n", F.lit(0)).cast("long").alias("n_obs"), "last_date"
    )
