"""Incremental ingest (stream with restart, batch-by-batch merge) equals the
batch ingest; a whole build checks, publishes, and keeps unchanged files."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from priceseries.config import DEFAULT_SETTINGS
from priceseries.operators import publish
from priceseries.plans import build, documents, jobs, quality
from priceseries.plans.fuel import FuelBuild
from priceseries.sources.tables import TABLE_NAMES, read_table


def _sorted(df):
    return df.orderBy("series", "obs_date").toPandas()


@pytest.fixture(scope="module")
def clean_dir(spark, data_root, tmp_path_factory):
    """The smallest tables without what rightly stops a build: surveys twice a
    week, members missing from the last bulletin, declared series without rows."""
    source, target = f"{data_root}/sf0.001", str(tmp_path_factory.mktemp("clean"))
    tables = {name: read_table(spark, source, name) for name in TABLE_NAMES}
    monday = F.dayofweek(F.col("period").try_cast("date")) == 2
    rows = tables["feed_rows"].where((F.col("feed") == "spot") | monday).dropDuplicates(["series", "period"])
    absent = [r["cc"] for r in jobs.check_members_present(spark, source).collect()]
    tables |= {
        "feed_rows": rows,
        "series_catalog": tables["series_catalog"].join(rows.select("series"), "series", "left_semi"),
        "members": tables["members"].where(~F.col("cc").isin(absent)),
    }
    for name, table in tables.items():
        table.write.parquet(f"{target}/{name}.parquet")
    return target


def _statuses(summary):
    rows = summary.collect()
    failed = {r["name"]: r["n_violations"] for r in rows if r["kind"] == "check" and r["status"] == "fail"}
    return failed, [r["status"] for r in rows if r["kind"] == "document"]


def _files(folder):
    return {str(f.relative_to(folder)): f.read_bytes() for f in folder.rglob("part-*")}


def _rewrite(folder, pattern, new):
    for file in folder.glob("part-*"):
        file.write_text(re.sub(pattern, new, file.read_text(), count=1))
        (folder / f".{file.name}.crc").unlink(missing_ok=True)


def test_full_build_publishes_then_keeps_unchanged(spark, clean_dir, tmp_path):
    root = tmp_path / "build"
    assert _statuses(build.run_build(spark, clean_dir, str(root))) == ({}, ["published"] * 5)
    published = _files(root / "published")
    assert _statuses(build.run_build(spark, clean_dir, str(root))) == ({}, ["unchanged"] * 5)
    assert _files(root / "published") == published
    assert spark.read.parquet(f"{root}/staging/legs_weekly_observed").where("n_obs > 0").count() > 0

    header = publish.parse_header(build.stored_lines(spark, str(root / "published"))).select("document", F.explode("meta.sources").alias("source"))
    sources = {(r["document"], r["source"]["name"]): r["source"] for r in header.collect()}
    assert {document for document, _ in sources} == set(documents.DOCUMENT_NAMES)
    assert all(s["url"].startswith("https://") and s["licence"] and s["series"] for s in sources.values())
    assert "EXR.D.SEK.EUR.SP00.A" in sources["exchange_rates", "ECB reference rates"]["series"]

    def failed():
        return {r["check"] for r in build.reverify_build(spark, clean_dir, str(root)).collect() if r["status"] == "fail"}

    assert failed() == set()
    # A published retail price goes missing, and the weekly margins claim to be synthetic.
    _rewrite(root / "published/retail_prices", r'"values":\[[^,\]]*,', '"values":[')
    _rewrite(root / "published/weekly_margins", '"synthetic":false', '"synthetic":true')
    assert failed() == {"V10", "VP", "V8b"}


def test_documents_are_written_from_stored_arrays(spark, data_root):
    """Numbering, ordering and writing a document read its arrays; none computes them again."""
    b = FuelBuild.load(spark, f"{data_root}/sf0.001")
    for doc in documents.all_documents(b):
        if doc.name != documents.EXCHANGE_RATES:
            assert doc.body.inputFiles() and all("/packed-" in file for file in doc.body.inputFiles()), doc.name
    assert all("/week-axis-" in file for file in b.week_axis.inputFiles())


def test_bulletin_cells_are_read_once(spark, data_root):
    b = FuelBuild.load(spark, f"{data_root}/sf0.001")
    assert not any("workbook_cells" in file for file in b.retail_prices.inputFiles())


def test_another_day_does_not_compute_stored_tables_again(spark, data_root):
    b = FuelBuild.load(spark, f"{data_root}/sf0.001")
    later = b.stamped(dt.date(2026, 9, 1))
    assert later.settings.as_of == dt.date(2026, 9, 1)
    for name in ("observations", "bulletin_prices", "week_axis", "day_axis"):
        assert getattr(later, name).inputFiles() == getattr(b, name).inputFiles(), name


def test_days_of_a_market_are_shuffled_once(spark, data_root):
    b = FuelBuild.load(spark, f"{data_root}/sf0.001")
    plan = b.range_aggregate._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1
    assert "series_key" not in "".join(line for line in plan.splitlines() if "Exchange" in line)


def test_repeated_stored_spot_row_fails_its_check(spark, clean_dir):
    b = FuelBuild.load(spark, clean_dir)
    tables = quality.staging_tables(b)
    tables["spot_daily"] = tables["spot_daily"].unionByName(tables["spot_daily"].limit(1))
    keys = quality.staging_violation_keys(b, tables).where("check = 'V2a'").collect()
    assert len(keys) == 1


def test_full_build_reports_the_check_that_stopped_it(spark, data_root):
    rows = jobs.full_build(spark, f"{data_root}/sf0.001").collect()
    assert {(r["status"], r["failed_check"]) for r in rows} == {("stopped", "V2c")}
    assert len({r["dataset"] for r in rows}) == 5


def test_reverify_uses_stored_settings(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    root = str(tmp_path / "stored")
    settings = DEFAULT_SETTINGS.with_(min_week_obs=2, built_on=dt.date(2026, 8, 12))
    build.write_staging(FuelBuild.load(spark, data_dir, settings), root)
    assert build.stored_settings(spark, root) == settings
    report = build.reverify_build(spark, data_dir, root).orderBy("seq").collect()
    assert [r["seq"] for r in report] == list(range(1, len(report) + 1))


def test_run_facts_are_stored_for_each_run(spark, tmp_path):
    runs = [(1, dt.date(2026, 8, 19), None, 3), (2, dt.date(2026, 8, 20), False, 2)]
    meta = publish.build_meta_rows(spark.createDataFrame(runs, "run_id long, built_on date, strict boolean, min_week_obs int"))
    assert sorted(map(tuple, publish.store_build_meta(meta, f"{tmp_path}/meta").collect())) == [
        (1, dt.date(2026, 8, 19), True, 3, "2026-08-19"), (2, dt.date(2026, 8, 20), False, 2, "2026-08-20")
    ]
    assert spark.read.parquet(f"{tmp_path}/meta/run_id=2").first()["min_week_obs"] == 2


def test_a_synthetic_build_is_spared_fresh_spot_data(spark, data_root):
    report = jobs.staging_check_report_strict_off(spark, f"{data_root}/sf0.001").orderBy("position").collect()
    assert [r["check"] for r in report] == list(quality.STAGING_CHECK_ORDER)
    assert {r["check"]: r["n_violations"] for r in report if r["status"] == "skipped"} == {"V7": None, "V16": None}
    failed = [r["check"] for r in report if r["status"] == "failed"]
    assert [r["check"] for r in report if r["decides"]] == failed[:1]


def test_registered_build_jobs_run(spark, data_root):
    for job in (jobs.reverify_build, jobs.publish_changed_datasets, jobs.write_published_documents):
        assert job(spark, f"{data_root}/sf0.001").count() > 0
