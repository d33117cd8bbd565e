"""Studies of price series: rows written by hand, and the jobs against their SQL."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from priceseries.operators import studies
from priceseries.plans import study_statements as sql
from priceseries.sources import bulletin
from priceseries.sources.tables import TABLE_NAMES

MONDAY = dt.date(2024, 1, 1)


def week(n):
    return MONDAY + dt.timedelta(weeks=n)


def shuffles(df):
    """How often the plan of ``df`` deals out rows by a key."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    con = duckdb.connect()
    for table in TABLE_NAMES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_root}/{request.param}/{table}.parquet')")
    yield f"{data_root}/{request.param}", con
    con.close()


def test_pump_prices_follow_crude(spark):
    # Up in week 1, unchanged in week 2, down in week 3; week 4 is missing, so week 5 has no move.
    crude = spark.createDataFrame([(week(n), v) for n, v in [(0, 80.0), (1, 84.2), (2, 84.2), (3, 80.0), (5, 90.0)]], "week_start date, value double")
    pump = spark.createDataFrame(
        [("a", week(0), 3.0), ("a", week(1), 3.05), ("a", week(2), 3.1), ("b", week(2), 2.0), ("b", week(3), 2.0), ("c", week(1), 1.0)],
        "series string, week_start date, value double",
    )
    got = rows_of(studies.response_to_moves(crude, pump, lags=1), "series", "lag")
    assert [r[:4] for r in got] == [("a", "up", 0, 1), ("a", "up", 1, 1), ("b", "down", 0, 1)]
    assert [round(x, 9) for r in got for x in r[4:]] == [4.2, 0.05, 0.5, 4.2, 0.1, 1.0, -4.2, 0.0, 0.0]


def test_weeks_of_a_pump_series_are_shuffled_once(spark):
    crude = spark.createDataFrame([(week(0), 80.0), (week(1), 84.2)], "week_start date, value double").coalesce(1)
    pump = spark.createDataFrame([("a", week(0), 3.0), ("a", week(1), 3.05)], "series string, week_start date, value double")
    plan = studies.response_to_moves(crude, pump)._jdf.queryExecution().executedPlan().toString()
    by_series = [line for line in plan.splitlines() if "Exchange hashpartitioning(series" in line]
    assert len(by_series) == 1 and "week_start" not in by_series[0].split(")")[0]


def test_a_missing_week_ends_a_stretch(spark):
    sides = [(0, 1.0, "above"), (1, 4.0, "above"), (3, 2.0, "above"), (4, -1.0, "below"), (5, None, "none"), (6, -2.0, "below"), (7, None, "none")]
    weeks = spark.createDataFrame([("m", "s", week(n), d, s) for n, d, s in sides], "market string, series_key string, week_start date, diff double, side string")
    assert rows_of(studies.stretches(weeks), "first_week") == [
        ("m", "s", week(0), week(1), "above", 2, 2.5, 4.0, False),
        ("m", "s", week(3), week(3), "above", 1, 2.0, 2.0, False),
        ("m", "s", week(4), week(4), "below", 1, -1.0, -1.0, False),
        ("m", "s", week(6), week(6), "below", 1, -2.0, -2.0, True),
    ]


def test_equal_prices_share_a_rank(spark):
    prices = [("SE", "with", 1.5, "EUR"), ("SE", "wo", 1.0, "EUR"), ("DE", "with", 1.7, "EUR"), ("DE", "wo", 1.2, "EUR"),
              ("FR", "with", 1.7 + 1e-12, "EUR"), ("GR", "wo", 0.9, "EUR"), ("US", "with", 1.1, "USD")]
    table = spark.createDataFrame([(week(0), "diesel", *p) for p in prices], "week_start date, fuel string, cc string, tax string, value double, currency string")
    rates = spark.createDataFrame([(week(0), 1.1)], "week_start date, per_eur double")
    members = spark.createDataFrame([("SE", True), ("DE", False), ("FR", False), ("GR", False)], "cc string, is_focus boolean")
    got = {r["cc"]: r for r in studies.compare_countries(table, rates, members).collect()}
    assert {cc: r["rnk"] for cc, r in got.items()} == {"DE": 1, "FR": 1, "SE": 3, "US": None}
    assert (got["DE"]["gap_tax_eur"], got["FR"]["tax_eur"], got["SE"]["gap_eur"]) == (0.0, None, 0.0)
    assert round(got["US"]["price_eur"], 12) == 1.0 and round(got["US"]["gap_eur"], 12) == -0.5
    assert studies.compare_countries(table, rates.limit(0), members).where("cc = 'US'").count() == 0


def test_ids_are_reconciled_exactly(spark):
    catalog = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", "3")], "series string, code string")
    observed = spark.createDataFrame([("a", week(3)), ("a", week(2)), ("A", week(3)), ("a ", week(3)), ("b", week(0))], "series string, obs_date date")
    assert rows_of(studies.reconcile_catalog(catalog, observed, week(3)), "series") == [
        ("A", None, "undeclared", 1, week(3)), ("a", "1", "current", 2, week(3)), ("a ", None, "undeclared", 1, week(3)),
        ("b", "2", "stopped", 1, week(0)), ("c", "3", "no_data", 0, None),
    ]


def test_a_workbook_without_names_is_rejected(spark):
    sheet = "Prices with taxes"
    cells = [("good", sheet, 1, "C", "SE_price_with_tax_diesel"), ("good", sheet, 4, "A", "45292"), ("good", sheet, 4, "C", "1500"),
             ("bad", sheet, 4, "A", "45292"), ("bad", sheet, 4, "C", "1500"), ("bad", "Notes", 1, "A", "not a price sheet")]
    cells = spark.createDataFrame(cells, "file string, sheet string, row_no int, col string, text string")
    members = spark.createDataFrame([("SE",), ("DE",)], "cc string")
    audit = bulletin.audit_bulletin_files(cells, bulletin.ingest_price_bulletin(cells, members), members)
    assert rows_of(audit, "file") == [("bad", False, 0, 0, None, None, ["DE", "SE"]), ("good", True, 1, 1, MONDAY, MONDAY, ["DE"])]


SPOT_ROWS = "market string, leg string, series string, obs_date date, landed_at timestamp, batch_id long, value double"


def spot_rows(spark, landed):
    """Spot rows of one market from (leg, day, landed on day, batch, value)."""
    days = [MONDAY + dt.timedelta(days=n) for n in range(40)]
    return spark.createDataFrame(
        [("m", leg, leg, days[day], dt.datetime.combine(days[at], dt.time()), batch, v) for leg, day, at, batch, v in landed], SPOT_ROWS
    )


def test_dearest_and_cheapest_area(spark):
    areas = [("b", 1.2, 1.1), ("a", 1.2, 1.1), ("c", 1.0, 1.1), ("d", None, 1.1)]
    table = spark.createDataFrame([(code, "diesel", week(0), v, n) for code, v, n in areas], "code string, fuel string, week_start date, value double, national double")
    (got,) = studies.area_spread(table).collect()
    assert tuple(got)[2:7] == (3, "a", 1.2, "c", 1.0) and round(got["spread"], 9) == 0.2 and got["national"] == 1.1


def test_error_of_an_early_mean(spark):
    days = [(n, v) for n, v in enumerate([1.0, 3.0, 2.0, 2.0, 2.0, 99.0])] + [(n + 7, 5.0) for n in range(4)]
    table = spark.createDataFrame([("m", "s", MONDAY + dt.timedelta(days=n), v) for n, v in days], "market string, series_key string, obs_date date, value double")
    assert rows_of(studies.early_mean_error(table), "n_days") == [("m", "s", 1, 1, 1.0, 1.0), *[("m", "s", n, 1, 0.0, 0.0) for n in (2, 3, 4)]]
