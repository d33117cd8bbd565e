"""Each injected fault trips its own check, and the first failing check in
execution order decides a build's error."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from priceseries.config import DEFAULT_SETTINGS
from priceseries.operators import checks, publish
from priceseries.plans import build, quality
from priceseries.plans.fuel import FuelBuild

D = dt.date


def _axis(spark, days):
    return spark.createDataFrame([(d,) for d in days], "week_start date")


def test_week_axis_faults(spark):
    good = [D(2026, 7, 27), D(2026, 8, 3), D(2026, 8, 10), D(2026, 8, 17)]
    assert checks.check_week_axis(_axis(spark, good), D(2026, 8, 19)).count() == 0
    gap = checks.check_week_axis(_axis(spark, [d for d in good if d != D(2026, 8, 3)]), D(2026, 8, 19)).collect()
    assert [(r["check"], r["week_start"]) for r in gap] == [("V1", D(2026, 8, 10))]
    late = checks.check_week_axis(_axis(spark, good + [D(2026, 8, 24)]), D(2026, 8, 19)).collect()
    assert [(r["check"], r["week_start"]) for r in late] == [("V1e", D(2026, 8, 24))]
    stale = checks.check_week_axis(_axis(spark, good[:2]), D(2026, 8, 19)).collect()
    assert [r["check"] for r in stale] == ["V1e"]
    empty = checks.check_week_axis(_axis(spark, []), D(2026, 8, 19)).collect()
    assert [(r["check"], r["week_start"]) for r in empty] == [("V1b", None)]


def test_trailing_mean_faults(spark):
    trailing = spark.createDataFrame(
        [("M", "k_ma7", D(2024, 1, 3), 20.0), ("M", "k_ma7", D(2024, 1, 4), 25.0), ("M", "k_ma7", D(2024, 1, 9), 1.0),
         ("M", "k_ma7", D(2024, 1, 2), 15.0)],
        "market string, series_key string, obs_date date, usd_per_bbl double",
    )
    recount = spark.createDataFrame(
        [("M", "k", D(2024, 1, 3), 20.0, 3), ("M", "k", D(2024, 1, 4), 20.0, 3), ("M", "k", D(2024, 1, 2), 15.0, 2),
         ("M", "k", D(2024, 1, 5), 22.0, 4)],
        "market string, series_key string, obs_date date, mean_usd_per_bbl double, n_obs bigint",
    )
    got = {(r["obs_date"], r["kind"]) for r in checks.check_trailing_mean(trailing, recount, 3).collect()}
    assert got == {(D(2024, 1, 4), "off"), (D(2024, 1, 9), "orphan"), (D(2024, 1, 2), "thin"), (D(2024, 1, 5), "missing")}


def test_published_means_meet_their_recount_where_it_is(spark):
    """Means and recount that hold each market in one task are compared there."""
    means = spark.createDataFrame([("M", "k_ma7", D(2024, 1, 3), 20.0)], "market string, series_key string, obs_date date, usd_per_bbl double")
    recount = spark.createDataFrame([("M", "k", D(2024, 1, 3), 21.0, 3)], "market string, series_key string, obs_date date, mean_usd_per_bbl double, n_obs bigint")
    found = checks.check_trailing_mean(means.repartition("market"), recount.repartition("market"), 3)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    assert [r["kind"] for r in found.collect()] == ["off"]


def test_repeats_are_counted_by_week(spark):
    """A series has one row a week to shuffle; a repeat is still found on its day."""
    days = [D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 2), D(2024, 1, 7), D(2024, 1, 8), D(2024, 1, 14), D(2024, 1, 14), D(2024, 1, 14)]
    found = checks.check_spot_unique(spark.createDataFrame([("S", day) for day in days], "series string, obs_date date"))
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert len(shuffles) == 1 and "obs_date" not in shuffles[0]
    assert {(r["obs_date"], r["n"]) for r in found.collect()} == {(D(2024, 1, 2), 2), (D(2024, 1, 14), 3)}


def test_leg_coverage_recounts_daily_rows(spark):
    pivot = spark.createDataFrame(
        [("M", D(2024, 1, 1), 2.5, 80.0, None)],
        "market string, week_start date, ulsd_usd_per_gal double, brent_usd_per_bbl double, wti_usd_per_bbl double",
    )
    daily = spark.createDataFrame(
        [("M", "ulsd", D(2024, 1, d), 2.5) for d in (1, 2, 3)] + [("M", "brent", D(2024, 1, d), 80.0) for d in (1, 8)],
        "market string, leg string, obs_date date, value double",
    )
    legs = (("ulsd", "ulsd_usd_per_gal"), ("brent", "brent_usd_per_bbl"), ("wti", "wti_usd_per_bbl"))
    got = [(r["leg"], r["n_obs"]) for r in checks.check_leg_coverage(pivot, daily, 3, legs).collect()]
    assert got == [("brent", 1)]


def test_members_and_rates(spark):
    members = spark.createDataFrame([("SE", "Sweden", True), ("DK", "Denmark", False)], "cc string, name_en string, is_focus boolean")
    prices = spark.createDataFrame(
        [("f", D(2026, 8, 10), "SE", "diesel", "with", 1.7), ("f", D(2026, 8, 3), "DK", "diesel", "with", 1.8)],
        "file string, obs_date date, cc string, fuel string, tax string, eur_per_l double",
    )
    got = [(r["week_start"], r["cc"]) for r in checks.check_members_present(prices, members).collect()]
    assert got == [(D(2026, 8, 10), "DK")]
    none = checks.check_members_present(prices.where("fuel = 'petrol'"), members).collect()
    assert [(r["week_start"], r["cc"]) for r in none] == [(None, None)]
    axis = _axis(spark, [D(2026, 8, 3), D(2026, 8, 10)])
    rates = spark.createDataFrame(
        [(D(2026, 8, 3), "USD", 1.1), (D(2026, 8, 10), "USD", 1.1), (D(2026, 8, 3), "SEK", 11.0), (D(2026, 8, 10), "SEK", None)],
        "week_start date, currency string, per_eur double",
    )
    assert [(r["week_start"], r["currency"]) for r in checks.check_grid_complete(axis, rates).collect()] == [
        (D(2026, 8, 10), "SEK")
    ]


def _stored(spark, data_root, tmp_path, name):
    root = str(tmp_path / name)
    build.write_staging(FuelBuild.load(spark, f"{data_root}/sf0.001", DEFAULT_SETTINGS), root)
    return root


def test_first_failing_check_decides_the_error(spark, data_root, tmp_path):
    root = _stored(spark, data_root, tmp_path, "empty-axis")
    axis_path = f"{root}/staging/week_calendar"
    schema = spark.read.parquet(axis_path).schema
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(axis_path)
    report = build.reverify_build(spark, f"{data_root}/sf0.001", root).orderBy("seq").collect()
    assert report[0]["error"] == "V1b"
    assert {r["check"]: r["status"] for r in report}["V1b"] == "fail"


def test_missing_settings_column_reports_schema_first(spark, data_root, tmp_path):
    root = _stored(spark, data_root, tmp_path, "no-min-obs")
    meta = f"{root}/staging/build_meta"
    spark.read.parquet(meta).drop("min_week_obs").write.mode("overwrite").parquet(f"{root}/meta-copy")
    spark.read.parquet(f"{root}/meta-copy").write.mode("overwrite").parquet(meta)
    report = build.reverify_build(spark, f"{data_root}/sf0.001", root).collect()
    assert [(r["check"], r["error"], r["first_keys"]) for r in report] == [("V1a", "V1a", "build_meta.min_week_obs")]


def test_thin_leg_trips_coverage_check(spark, data_root, tmp_path):
    root = _stored(spark, data_root, tmp_path, "thin-leg")
    legs_path = f"{root}/staging/legs_weekly"
    legs = spark.read.parquet(legs_path)
    far = D(2030, 1, 7)
    extra = legs.limit(1).withColumn("week_start", F.lit(far)).withColumn("brent_usd_per_bbl", F.lit(80.0))
    legs.unionByName(extra).write.mode("overwrite").parquet(f"{root}/legs-copy")
    spark.read.parquet(f"{root}/legs-copy").write.mode("overwrite").parquet(legs_path)
    report = {r["check"]: (r["status"], r["first_keys"]) for r in build.reverify_build(spark, f"{data_root}/sf0.001", root).collect()}
    assert report["V13"][0] == "fail" and "2030-01-07" in report["V13"][1]


def _document_faults(spark, tmp_path, docs: dict[str, list[str]]):
    for name, lines in docs.items():
        folder = tmp_path / name
        folder.mkdir(parents=True)
        (folder / "part-00000.txt").write_text("\n".join(lines) + "\n")
        (folder / "part-00001.txt").write_text('{"kind":"end","ord":2147483647}\n')
    read = publish.read_document_lines(spark, f"{tmp_path}/*")
    return {r["document"]: r["fault"] for r in quality.document_shape_check(read).collect()}


def test_document_shape_faults(spark, tmp_path):
    meta = '"meta":{"generated":"2026-08-19","synthetic":false}'
    good_rates = [
        '{"kind":"header","document":"exchange_rates",' + meta + ',"axis_name":"weeks","axis":["2026-08-10"]}',
        '{"kind":"entry","ord":1,"entry":{"currency":"USD","rates":[1.1]}}',
    ]
    retail = [
        '{"kind":"header","document":"retail_prices",' + meta + ',"axis_name":"weeks","axis":["2026-08-10"]}',
        '{"kind":"entry","ord":1,"entry":{"cc":"SE","fuel":"diesel","tax":"with","currency":"EUR","values":[1.7]}}',
    ]
    assert _document_faults(spark, tmp_path / "good", {"exchange_rates": good_rates, "retail_prices": retail}) == {}
    bad_rates = [good_rates[0], '{"kind":"entry","ord":1,"entry":{"currency":"USD","rates":"1.1"}}']
    daily_weeks = [
        '{"kind":"header","document":"daily_margins",' + meta + ',"axis_name":"weeks","axis":["2026-08-10"]}',
        '{"kind":"entry","ord":1,"entry":{"key":"ulsd_brent","values":[20.0]}}',
    ]
    no_flag = [retail[0].replace('"synthetic":false', '"synthetic":"no"'), retail[1]]
    faults = _document_faults(
        spark, tmp_path / "bad", {"exchange_rates": bad_rates, "daily_margins": daily_weeks, "retail_prices": no_flag}
    )
    assert faults == {
        "exchange_rates": "rates are not arrays",
        "daily_margins": "daily document has weeks",
        "retail_prices": "synthetic is not a boolean",
    }


def test_cut_and_keyless_documents_are_faulty(spark, tmp_path):
    header = '{"kind":"header","document":"%s","meta":{"synthetic":false},"axis_name":"weeks","axis":["2026-08-10"]}'
    series = [f'{{"kind":"entry","ord":{k},"entry":{{"market":"{m}","key":"brent","values":[1.7]}}}}' for k, m in enumerate("ABC", 1)]
    cases = {
        "a line is not JSON": ("weekly_margins", series[:2] + [series[2][:-9]]),
        "cut short": ("daily_margins", [series[0], series[2]]),
        "a series lacks its keys": ("retail_prices", ['{"kind":"entry","ord":1,"entry":{"fuel":"diesel","tax":"with","values":[1.7]}}']),
        "no series": ("regional_prices", []),
        "meta is not an object": ("exchange_rates", ['{"kind":"entry","ord":1,"entry":{"currency":"USD","rates":[1.1]}}']),
    }
    docs = {name: [(header % name).replace('"weeks"', '"days"'), *lines] for name, lines in cases.values()}
    docs["exchange_rates"][0] = docs["exchange_rates"][0].replace('"meta"', '"other"')
    assert _document_faults(spark, tmp_path, docs) == {name: fault for fault, (name, _) in cases.items()}


def test_a_document_without_its_end_was_cut(spark, tmp_path):
    (tmp_path / "weekly_margins").mkdir()
    header = '{"kind":"header","document":"weekly_margins","meta":{"synthetic":false},"axis":["2026-08-10"]}'
    entry = '{"kind":"entry","ord":1,"entry":{"market":"A","key":"brent","values":[1.7]}}'
    (tmp_path / "weekly_margins/part-0.txt").write_text(f"{header}\n{entry}\n")
    (fault,) = quality.document_shape_check(publish.read_document_lines(spark, f"{tmp_path}/*")).collect()
    assert fault["fault"] == "cut short"


def test_a_wrong_stamp_is_found(spark):
    meta = spark.createDataFrame([(1, True), (2, False)], "run_id long, strict boolean")
    stamps = [(1, "weekly_margins", True), (1, "retail_prices", None), (2, "weekly_margins", True), (2, "retail_prices", False)]
    found = quality.stamp_and_pairing_check(meta, spark.createDataFrame(stamps, "run_id long, document string, synthetic boolean"))
    assert sorted(map(tuple, found.collect())) == [
        ("V8b", 1, "retail_prices"), ("V8b", 1, "weekly_margins"), ("V8b", 2, "retail_prices"), ("VP", 1, "weekly_margins"),
    ]


def test_stored_arrays_are_held_against_the_stored_axis(spark, tmp_path):
    def write(name, axis, entries, part=0):
        (tmp_path / name).mkdir(exist_ok=True)
        header = [f'{{"kind":"header","document":"{name}","axis":{axis}}}'] if axis else []
        lines = header + [f'{{"kind":"entry","ord":1,"entry":{{{e}}}}}' for e in entries]
        (tmp_path / name / f"part-{part}.txt").write_text("\n".join(lines))

    weeks = '["2026-08-03","2026-08-10"]'
    write("weekly_margins", weeks, [
        '"market":"A","key":"ulsd_brent","values":[1.0,null]',
        '"market":"A","key":"gasoil_brent","values":[]',
        '"market":"B","key":"ulsd_brent","values":[]',
    ])
    write("retail_prices", weeks, ['"cc":"SE","fuel":"diesel","tax":"with","values":[1.0,2.0]'])
    write("retail_prices", None, ['"cc":"FI","fuel":"diesel","tax":"with","values":[1.0]'], part=1)
    write("exchange_rates", weeks, ['"currency":"USD","rates":[1.1,null]', '"currency":"SEK","rates":[11.0,11.1]', '"currency":"NOK"'])
    write("regional_prices", "null", ['"code":"AR1","fuel":"diesel","values":null'])
    write("daily_margins", weeks, ['"market":"A","key":"ulsd_brent","values":[1.0,2.0,3.0]'])
    found = quality.written_arrays_check(publish.read_document_lines(spark, f"{tmp_path}/*")).collect()
    assert {(r["check"], r["key"]) for r in found} == {
        ("V9", "B|ulsd_brent"), ("V10", "FI|diesel|with"), ("V11", "USD"), ("V11", "NOK"), ("V11b", "AR1|diesel"), ("V17", "A|ulsd_brent"),
    }


def test_document_lines_are_parsed_once_for_all_checks(spark, tmp_path):
    (tmp_path / "weekly_margins").mkdir()
    (tmp_path / "weekly_margins" / "part-0.txt").write_text('{"kind":"header","document":"weekly_margins"}')
    found = build.document_checks(publish.read_document_lines(spark, f"{tmp_path}/*"), True)
    assert "from_json" not in found._jdf.queryExecution().executedPlan().toString().lower()
    assert "V8" in {r["check"] for r in found.collect()}
