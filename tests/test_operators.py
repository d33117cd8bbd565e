"""Operators on small rows built here, including odd ones: padded numbers,
impossible dates, repeated rows, ties and empty inputs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from priceseries.functions.columns import exact_mean, excel_serial_to_date, iso_date, parse_decimal, round_half_away
from priceseries.functions.labels import label_country, label_fuel, label_matches, label_tax
from priceseries.operators import history, pricing, publish, views
from priceseries.operators import timeseries as ts
from priceseries.sources import bulletin, feeds

D = dt.date
T = dt.datetime

FEED_SCHEMA = (
    "series string, period string, value string, units string, feed string, batch_id bigint, page_no int, landed_at timestamp"
)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_strict_periods_and_lenient_numbers(spark):
    rows = [
        ("S", "2024-01-02", " 81.5 ", "$/BBL", "spot", 1, 1, T(2024, 1, 3)),
        ("S", "2024-02-31", "80", "$/BBL", "spot", 1, 1, T(2024, 1, 3)),  # impossible day
        ("S", " 2024-01-02", "80", "$/BBL", "spot", 1, 1, T(2024, 1, 3)),  # padded period
        ("S", "2024-1-02", "80", "$/BBL", "spot", 1, 1, T(2024, 1, 3)),
        ("S", "2024-01-02T00:00", "80", "$/BBL", "spot", 1, 1, T(2024, 1, 3)),
        ("S", "", "80", "$/BBL", "spot", 1, 1, T(2024, 1, 3)),
        ("S", "2024-01-03", "NA", "$/BBL", "spot", 1, 1, T(2024, 1, 3)),
        ("S", "2024-01-03", ".", "$/BBL", "spot", 1, 1, T(2024, 1, 3)),
        ("S", "2024-01-03", "", "$/BBL", "spot", 1, 1, T(2024, 1, 3)),
        ("S", "2024-01-03", None, "$/BBL", "spot", 1, 1, T(2024, 1, 3)),
        ("S", "2024-01-03", "1e3", "$/BBL", "spot", 1, 1, T(2024, 1, 3)),
        ("S", "2024-01-04", "-2.25", "$/BBL", "spot", 1, 1, T(2024, 1, 3)),
        ("S", "2021-12-31", "70", "$/BBL", "spot", 1, 1, T(2024, 1, 3)),  # before the start week
        ("S", "2024-01-02", " 81.5 ", "$/BBL", "spot", 1, 1, T(2024, 1, 3)),  # repeated row
    ]
    clean = feeds.clean_observations(feed(spark, rows), D(2022, 1, 3))
    got = sorted((r["obs_date"], r["value"]) for r in clean.collect())
    assert got == [(D(2024, 1, 2), 81.5), (D(2024, 1, 2), 81.5), (D(2024, 1, 4), -2.25)]
    bad = feeds.quarantine_feed_rows(feed(spark, rows)).collect()
    assert sorted(r["period"] for r in bad) == sorted(
        ["2024-02-31", " 2024-01-02", "2024-1-02", "2024-01-02T00:00", ""]
    )
    assert {r["reason"] for r in bad} == {"bad_period"}


def test_latest_landing_breaks_ties_and_counts_repeats(spark):
    rows = [
        ("S", "2024-01-02", "1", "u", "spot", 1, 1, T(2024, 1, 3)),
        ("S", "2024-01-02", "1", "u", "spot", 1, 1, T(2024, 1, 3)),
        ("S", "2024-01-02", "2", "u", "spot", 2, 1, T(2024, 1, 10)),
        ("S", "2024-01-02", "3", "u", "spot", 3, 1, T(2024, 1, 10)),  # same landing time, larger batch
        ("S", "2024-01-02", "NA", "u", "spot", 9, 1, T(2024, 2, 1)),  # no value never wins
        ("T", "2024-01-02", "5", "u", "spot", 4, 1, T(2024, 1, 3)),
        ("T", "2024-01-02", "6", "u", "spot", 4, 1, T(2024, 1, 3)),  # full tie: larger value
    ]
    got = {r["series"]: r for r in feeds.ingest_feed_observations(feed(spark, rows), D(2022, 1, 3)).collect()}
    assert (got["S"]["value"], got["S"]["batch_id"], got["S"]["n_rows"]) == (3.0, 3, 4)
    assert (got["T"]["value"], got["T"]["n_rows"]) == (6.0, 2)


def test_latest_landing_is_an_associative_merge(spark):
    rng = random.Random(7)
    rows = [
        (f"S{rng.randint(0, 3)}", f"2024-01-{rng.randint(1, 9):02d}", str(rng.randint(1, 5)), "u", "spot",
         b, 1, T(2024, 1, 10) + dt.timedelta(days=b // 3))
        for b in range(30) for _ in range(5)
    ]
    whole = feeds.ingest_feed_observations(feed(spark, rows), D(2022, 1, 3))
    first = feeds.ingest_feed_observations(feed(spark, [r for r in rows if r[5] < 15]), D(2022, 1, 3))
    second = feeds.ingest_feed_observations(feed(spark, [r for r in rows if r[5] >= 15]), D(2022, 1, 3))
    merged = feeds.latest_landing(first.unionByName(second))
    assert sorted(whole.collect()) == sorted(merged.collect())


def test_landed_rows_are_sorted_once(spark):
    """Landed rows are many, so they are neither sorted nor aggregated before they are shuffled."""
    rows = feed(spark, [("S", "2024-01-02", "1", "u", "spot", 1, 1, T(2024, 1, 3))])
    plan = feeds.ingest_feed_observations(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    before = plan[plan.index("Exchange"):]
    assert "Aggregate" not in before and "Sort" not in before


def test_audit_pages_counts_repeats_and_gaps(spark):
    rows = [("S", "2024-01-02", "1", "u", "spot", 1, p, T(2024, 1, 3)) for p in (1, 2) for _ in range(3)]
    rows += [("S", "2024-01-02", "1", "u", "spot", 2, 2, T(2024, 1, 3))]  # batch 2 lacks page 1
    got = {r["batch_id"]: r for r in feeds.audit_feed_pages(feed(spark, rows), page_size=3).collect()}
    assert (got[1]["pages"], got[1]["rows"], got[1]["last_page_rows"], got[1]["complete"], got[1]["gap"]) == (
        2, 6, 3, False, False
    )
    assert (got[2]["complete"], got[2]["gap"]) == (True, True)


def test_covered_weekly_mean_floor(spark):
    rows = [("M", "brent", D(2026, 8, 10), 84.16), ("M", "brent", D(2026, 8, 11), 88.39)]
    rows += [("M", "brent", D(2026, 8, 3 + i), v) for i, v in enumerate((80.0, 81.0, 82.0))]
    df = spark.createDataFrame(rows, "market string, leg string, obs_date date, value double")
    got = {r["week_start"]: (r["value"], r["n_obs"]) for r in ts.covered_weekly_mean(df, ["market", "leg"], "value", 3).collect()}
    assert got == {D(2026, 8, 10): (None, 2), D(2026, 8, 3): (81.0, 3)}


def test_trailing_mean_uses_calendar_days(spark):
    days = [D(2024, 1, d) for d in (1, 2, 3, 4, 8, 15)]
    values = [10.0, 20.0, 30.0, None, 40.0, 50.0]
    df = spark.createDataFrame(
        [("M", "k", d, v) for d, v in zip(days, values)], "market string, series_key string, obs_date date, v double"
    )
    got = ts.trailing_mean(df, ["market", "series_key"], "v", "obs_date", 7, 3, "ma").orderBy("obs_date").collect()
    assert [r["ma"] for r in got] == [None, None, 20.0, 20.0, 30.0, None]


def test_range_aggregate_matches_brute_force(spark):
    rng = random.Random(3)
    base = D(2024, 1, 1)
    pts = [("M", "k", base + dt.timedelta(days=rng.randint(0, 40)), rng.choice([None, float(rng.randint(1, 9))])) for _ in range(60)]
    pts = list({(p[0], p[1], p[2]): p for p in pts}.values())
    df = spark.createDataFrame(pts, "market string, series_key string, obs_date date, v double")
    got = {r["obs_date"]: (r["mean_value"], r["n_obs"]) for r in ts.range_aggregate(df, df, ["market", "series_key"], "obs_date", "v", 7).collect()}
    for _, _, d, _ in pts:
        window = [v for _, _, e, v in pts if v is not None and d - dt.timedelta(days=7) < e <= d]
        want = (sum(window) / len(window) if window else None, len(window))
        assert got[d][1] == want[1]
        assert (got[d][0] is None and want[0] is None) or abs(got[d][0] - want[0]) < 1e-12


def test_range_aggregate_keeps_every_anchor(spark):
    points = spark.sql("SELECT * FROM VALUES ('a', DATE'2026-01-01', 1.0D), ('a', DATE'2026-01-03', 4.0D), (NULL, DATE'2026-01-03', 9.0D) t(s, d, v)")
    anchors = spark.sql("SELECT * FROM VALUES ('a', DATE'2026-01-04'), ('a', DATE'2026-01-04'), ('b', DATE'2026-01-04'), (NULL, DATE'2026-01-03') t(s, d)")
    got = ts.range_aggregate(anchors, points, ["s"], "d", "v", 7).collect()
    assert sorted(((r.s, r.d.day, r.mean_value, r.n_obs) for r in got), key=str) == [
        ("a", 4, 2.5, 2), ("a", 4, 2.5, 2), ("b", 4, None, 0), (None, 3, None, 0)
    ]


def test_range_aggregate_leaves_series_where_they_are(spark):
    points = spark.range(9).select(F.col("id").alias("s"), F.lit(D(2026, 1, 5)).alias("d"), F.lit(1.0).alias("v")).repartition("s")
    plan = ts.range_aggregate(points, points, ["s"], "d", "v", 7)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(11)
    rates = [("USD", D(2021, 11, 15) + dt.timedelta(days=rng.randint(0, 120)), float(i)) for i in range(40)]
    rates = list({(c, d): (c, d, v) for c, d, v in rates}.values())
    rates += [("SEK", D(2022, 3, 1), 11.0)]  # starts late
    weeks = [D(2021, 11, 15) + dt.timedelta(days=7 * i) for i in range(20)]
    left = spark.createDataFrame([(c, w) for c in ("USD", "SEK") for w in weeks], "currency string, week_start date")
    right = spark.createDataFrame(rates, "currency string, rate_date date, per_eur double")
    got = {(r["currency"], r["week_start"]): (r["rate_date"], r["per_eur"]) for r in ts.asof_join(
        left, right, ["currency"], "week_start", "rate_date", ["per_eur"], right_bucket=ts.monday_on_or_after
    ).collect()}
    for c in ("USD", "SEK"):
        for w in weeks:
            earlier = [(d, v) for cc, d, v in rates if cc == c and d <= w]
            if earlier:
                assert got[(c, w)] == max(earlier)
            else:
                assert (c, w) not in got


def test_convert_currency_through_eur(spark):
    prices = spark.createDataFrame(
        [("US", "diesel", "with", D(2024, 1, 1), "USD", 1.25), ("SE", "diesel", "with", D(2024, 1, 1), "EUR", 2.0),
         ("XX", "diesel", "with", D(2024, 1, 1), "GBP", 2.0)],
        "cc string, fuel string, tax string, week_start date, currency string, value double",
    )
    rates = spark.createDataFrame(
        [("USD", D(2024, 1, 1), 1.25), ("SEK", D(2024, 1, 1), 11.0)], "currency string, week_start date, per_eur double"
    )
    sek = {r["cc"]: r["value"] for r in pricing.convert_currency(prices, rates, "SEK").collect()}
    assert sek["US"] == pytest.approx(11.0) and sek["SE"] == pytest.approx(22.0) and sek["XX"] is None
    usd = {r["cc"]: r["value"] for r in pricing.convert_currency(prices, rates, "USD").collect()}
    assert usd["US"] == 1.25


def test_classify_threshold_sides(spark):
    df = spark.createDataFrame(
        [("M", "ulsd_brent", D(2024, 1, d), v) for d, v in ((1, 26.0), (8, 24.0), (15, 25.004), (22, None))],
        "market string, series_key string, week_start date, value double",
    )
    got = [r["side"] for r in views.classify_threshold(df, 25.0).orderBy("week_start").collect()]
    assert got == ["above", "below", "at", "none"]


def test_rounding_half_away_on_shortest_text(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (None,), (17.27499999999999,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got == [1.01, -1.01, None, 17.27, 2.68]


def test_excel_serials_and_numbers(spark):
    df = spark.createDataFrame([("46244",), ("46244.0",), (" 46237 ",), ("Source: footnote",), (None,)], "t string")
    got = [r[0] for r in df.select(excel_serial_to_date("t")).collect()]
    assert got == [D(2026, 8, 10), D(2026, 8, 10), D(2026, 8, 3), None, None]
    nums = spark.createDataFrame([(" 1.5",), ("n.a.",), ("+2",), ("NaN",), ("1,5",)], "t string")
    assert [r[0] for r in nums.select(parse_decimal("t")).collect()] == [1.5, None, 2.0, None, None]
    assert spark.createDataFrame([("2024-02-29",)], "t string").select(iso_date("t")).first()[0] == D(2024, 2, 29)


def test_price_labels(spark):
    names = ["SE_price_with_tax_euro95", "DE_price_wo_tax_diesel", "SE_exchange_rate", "EUR_price_with_tax_diesel",
             "se_price_with_tax_diesel", "SE_price_with_tax_lpg", "SE_price_with_tax_diesel ", "CTR"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r["name"]: (r["m"], r["cc"], r["fuel"], r["tax"]) for r in df.select(
        "name", label_matches("name").alias("m"), label_country("name").alias("cc"),
        label_fuel("name").alias("fuel"), label_tax("name").alias("tax")).collect()}
    assert got["SE_price_with_tax_euro95"] == (True, "SE", "gasoline", "with")
    assert got["DE_price_wo_tax_diesel"] == (True, "DE", "diesel", "wo")
    for other in names[2:]:
        assert got[other] == (False, None, None, None)


def test_bulletin_sheet_to_prices(spark):
    cells = [
        ("wb", "Prices with taxes", 1, "B", "CTR"), ("wb", "Prices with taxes", 1, "C", "SE_exchange_rate"),
        ("wb", "Prices with taxes", 1, "D", "SE_price_with_tax_euro95"),
        ("wb", "Prices with taxes", 1, "E", "SE_price_with_tax_diesel"),
        ("wb", "Prices with taxes", 1, "F", "EU_price_with_tax_diesel"),
        ("wb", "Prices with taxes", 2, "D", "Petrol"), ("wb", "Prices with taxes", 3, "D", "1000 l"),
        ("wb", "Prices with taxes", 4, "A", "46244"), ("wb", "Prices with taxes", 4, "B", "CTR"),
        ("wb", "Prices with taxes", 4, "C", "0.09"), ("wb", "Prices with taxes", 4, "D", "1300"),
        ("wb", "Prices with taxes", 4, "E", "1700"), ("wb", "Prices with taxes", 4, "F", "1650"),
        ("wb", "Prices with taxes", 5, "A", "46237"), ("wb", "Prices with taxes", 5, "B", "CTR"),
        ("wb", "Prices with taxes", 5, "C", "0.09"), ("wb", "Prices with taxes", 5, "D", "1310"),
        ("wb", "Prices with taxes", 5, "F", "1640"), ("wb", "Prices with taxes", 6, "A", "footnote"),
        ("wb", "Prices with taxes", 6, "D", "n.a."),
        ("wb", "Notes", 1, "D", "SE_price_with_tax_euro95"), ("wb", "Notes", 4, "A", "46244"),
        ("wb", "Notes", 4, "D", "999"),
    ]
    df = spark.createDataFrame(cells, "file string, sheet string, row_no int, col string, text string")
    members = spark.createDataFrame([("SE", "Sweden", True)], "cc string, name_en string, is_focus boolean")
    got = sorted((r["obs_date"], r["fuel"], r["tax"], r["eur_per_l"]) for r in bulletin.ingest_price_bulletin(df, members).collect())
    assert got == [(D(2026, 8, 3), "gasoline", "with", 1.31), (D(2026, 8, 10), "diesel", "with", 1.7),
                   (D(2026, 8, 10), "gasoline", "with", 1.3)]


def test_week_calendar_bounds(spark):
    none = spark.createDataFrame([], "week_start date")
    weeks = [r[0] for r in ts.week_calendar(spark, none, D(2026, 7, 20), D(2026, 8, 19)).collect()]
    assert weeks == [D(2026, 7, 20), D(2026, 7, 27), D(2026, 8, 3), D(2026, 8, 10)]
    late = spark.createDataFrame([(D(2026, 9, 7),)], "week_start date")
    weeks = [r[0] for r in ts.week_calendar(spark, late, D(2026, 8, 3), D(2026, 8, 19)).collect()]
    assert weeks == [D(2026, 8, 3), D(2026, 8, 10), D(2026, 8, 17)]
    assert ts.week_calendar(spark, none, D(2027, 1, 4), D(2026, 8, 19)).count() == 0


def test_pack_then_unpack_round_trip(spark):
    axis = [D(2024, 1, 1) + dt.timedelta(days=7 * i) for i in range(4)]
    aligned = spark.createDataFrame(
        [("a", d, v) for d, v in zip(axis, (1.0, None, 3.0, None))] + [("b", d, None) for d in axis],
        "key string, week_start date, value double",
    )
    packed = ts.pack_series(aligned, ["key"], "week_start", "value", empty_if_all_null=True)
    got = {r["key"]: r["values"] for r in packed.collect()}
    assert got == {"a": [1.0, None, 3.0, None], "b": []}
    header = spark.createDataFrame([(axis,)], "axis array<date>")
    rows = publish.unpack_series(header, packed, ["key"]).orderBy("key", "position").collect()
    assert [(r["key"], r["position"], r["week_start"], r["value"]) for r in rows] == [
        ("a", i, axis[i], v) for i, v in enumerate((1.0, None, 3.0, None))
    ]


def test_extremes_keep_focus_and_us(spark):
    latest = spark.createDataFrame(
        [("diesel", "with", cc, v) for cc, v in (("AT", 2.0), ("BE", 1.9), ("CZ", 1.5), ("DE", 1.8), ("SE", 1.7),
                                                 ("US", 1.6), ("FR", 1.4), ("GR", 1.4))],
        "fuel string, tax string, cc string, value_eur double",
    )
    got = {r["cc"]: (r["rnk"], r["reason"]) for r in views.extremes(latest).collect()}
    assert got == {"AT": (1, "top"), "BE": (2, "top"), "FR": (7, "bottom"), "GR": (8, "bottom"),
                   "SE": (4, "focus"), "US": (5, "us")}


def test_publish_guard_and_run_facts(spark):
    runs = spark.createDataFrame(
        [(1, D(2026, 8, 19), None, 3, "live"), (2, D(2026, 8, 19), False, 3, "fixtures"), (3, D(2026, 8, 12), True, None, "live"),
         (4, D(2026, 8, 5), True, 0, "offline")],
        "run_id bigint, built_on date, strict boolean, min_week_obs int, mode string",
    )
    got = {r["run_id"]: (r["synthetic"], r["valid"], r["publishable"], r["reason"]) for r in publish.guard_synthetic_publish(runs).collect()}
    assert got == {1: (False, True, True, "ok"), 2: (True, True, False, "synthetic"), 3: (False, False, False, "invalid"),
                   4: (False, False, False, "invalid")}
    meta = publish.record_build_meta(runs, 1).first()
    assert (meta["strict"], meta["generated"]) == (True, "2026-08-19")
    with pytest.raises(publish.BuildMetaError, match="min_week_obs"):
        publish.record_build_meta(runs, 3)
    with pytest.raises(publish.BuildMetaError):
        publish.record_build_meta(runs, 99)


def test_omitted_members(spark):
    observed = spark.createDataFrame(
        [("SE", f, t) for f in ("gasoline", "diesel") for t in ("with", "wo")] + [("US", "diesel", "with")],
        "cc string, fuel string, tax string",
    )
    labels = spark.createDataFrame([("SE", "Sweden"), ("US", "United States")], "cc string, label string")
    got = sorted(tuple(r) for r in views.omitted_members(observed, labels).select("fuel", "tax", "cc", "label").collect())
    assert got == [("diesel", "wo", "US", "United States"), ("gasoline", "with", "US", "United States"),
                   ("gasoline", "wo", "US", "United States")]


def test_texts_that_end_in_a_line_break_do_not_match(spark):
    df = spark.createDataFrame([("2024-01-05", "SE_price_with_tax_diesel"), ("2024-01-05\n", "SE_price_with_tax_diesel\n")], "d string, l string")
    rows = df.select(iso_date("d").isNotNull(), label_matches("l")).collect()
    assert [tuple(r) for r in rows] == [(True, True), (False, False)]


def test_means_of_very_large_values(spark):
    df = spark.createDataFrame([(1, 1e21), (1, 3e21), (2, 0.1), (2, 0.2)], "k int, v double")
    means = {r["k"]: r["m"] for r in df.groupBy("k").agg(exact_mean("v").alias("m")).collect()}
    assert means == {1: 2e21, 2: 0.15}


def test_aligned_series_keep_gaps_and_repeats(spark):
    points = spark.sql("SELECT * FROM VALUES ('a', DATE'2026-01-05', 1.0), ('a', DATE'2026-01-05', 2.0), ('a', DATE'2026-01-06', 3.0), ('x', DATE'2026-01-05', 4.0) t(s, d, v)")
    axis = spark.sql("SELECT * FROM VALUES (DATE'2026-01-05'), (DATE'2026-01-12') t(d)")
    series = spark.sql("SELECT * FROM VALUES ('a'), ('b') t(s)")
    aligned = ts.align_to_axis(points, axis, series, ["s"], "d")
    assert sorted(((r.s, r.d.day, r.v) for r in aligned.collect()), key=str) == [
        ("a", 12, None), ("a", 5, 1.0), ("a", 5, 2.0), ("b", 12, None), ("b", 5, None)
    ]


def test_the_grid_of_series_and_dates_is_not_broadcast(spark):
    """Only values are asked for, so a planner may turn the sides of a join round."""
    axis = spark.sql("SELECT explode(sequence(DATE'2022-01-03', DATE'2026-01-05', INTERVAL 7 DAYS)) AS d")
    series = spark.range(2000).select(F.col("id").alias("s"))
    points = spark.range(10**7).select(F.col("id").alias("s"), F.lit(dt.date(2026, 1, 5)).alias("d"), F.lit(1.0).alias("v"))
    aligned = ts.align_to_axis(points, axis, series, ["s"], "d").where("v IS NOT NULL")
    plan = aligned._jdf.queryExecution().sparkPlan().toString().splitlines()
    crosses = [line.index("BroadcastNestedLoopJoin") for line in plan if "BroadcastNestedLoopJoin" in line]
    joins = [line.index("BroadcastHashJoin") for line in plan if "BroadcastHashJoin" in line and "LeftSemi" not in line]
    assert crosses and all(cross < join for cross in crosses for join in joins)


def test_landed_rows_meet_their_first_run_where_they_are(spark):
    """First runs are broadcast, so rows that were not late drop before anything is shuffled."""
    rows = [("S", "spot", D(2024, 1, 2), 1, T(2024, 1, 3), 1.0)] + 2 * [("S", "spot", D(2024, 1, 2), 2, T(2024, 1, 12), 2.0)]
    clean = spark.createDataFrame(rows, "series string, feed string, obs_date date, batch_id long, landed_at timestamp, value double")
    late = history.late_arrivals(clean)
    plan = late._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    assert [(r["feed"], r["delay_weeks"], r["n_rows"]) for r in late.collect()] == [("spot", 1, 1)]


def test_the_texts_of_a_feed_row_are_parsed_once(spark):
    rows = feed(spark, [("S", "2024-01-02", "80", "$/BBL", "spot", 1, 1, T(2024, 1, 3))])
    plan = feeds.clean_observations(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("try_cast(period") == 1


def test_packing_compares_dates_without_a_function_per_pair(spark):
    aligned = spark.createDataFrame([("a", D(2024, 1, 8), 2.0), ("a", D(2024, 1, 1), None)], "key string, week_start date, value double")
    packed = ts.pack_series(aligned, ["key"], "week_start", "value")
    assert packed.first()["values"] == [None, 2.0]
    assert "lambda" not in packed._jdf.queryExecution().executedPlan().toString()
