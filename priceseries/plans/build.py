"""The full build and re-verification.

A build runs ingest, writes staging tables, runs every staging check, builds
the five documents, writes them aside, runs the document checks, and only
then publishes: a synthetic or invalid build never replaces published data,
and a dataset whose content is unchanged apart from its generation stamp
keeps its previous file and stamp.

Folder layout below a build root::

    staging/<table>/           Parquet staging tables (replaced each build)
    quarantine/                landed rows with malformed periods
    candidate/<document>/      documents written aside before their checks
    published/<document>/      the published documents
    replaced/<document>-<id>/  documents that later ones took the place of
    report/                    the ordered check report of the build
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from priceseries.config import DEFAULT_SETTINGS, BuildSettings
from priceseries.operators import publish
from priceseries.plans import documents, quality
from priceseries.plans.fuel import FuelBuild, store_once


class BuildFailed(RuntimeError):
    """A staging or document check failed; nothing was published."""


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts]) if "://" in root else os.path.join(root, *parts)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


# Staging tables, the build attribute each one stores, and the staging
# tables it is planned from. Current observations come first: every later
# table is planned only after the tables it reads were written, so it reads
# their stored copies and the landed feed rows are resolved once per build.
STAGING = (
    ("observations", "observations", ()),
    ("spot_raw", "spot_raw", ()),
    ("bulletin_raw", "bulletin_prices", ()),
    ("spot_daily", "spot_legs", ("observations",)),
    ("retail_us_raw", "us_retail_raw", ("observations",)),
    ("region_raw", "regional_raw", ("observations",)),
    ("week_calendar", "week_axis", ("retail_us_raw", "region_raw", "bulletin_raw")),
    ("day_axis", "day_axis", ("spot_daily",)),
    ("fx_weekly", "exchange_rates_weekly", ("week_calendar",)),
    ("legs_weekly_observed", "weekly_legs", ("spot_daily",)),
    ("legs_weekly", "pivot_weekly_legs", ("spot_daily", "week_calendar")),
    ("legs_daily", "daily_legs", ("spot_daily", "day_axis")),
    ("weekly_spreads", "weekly_spreads", ("legs_weekly",)),
    ("daily_spreads", "daily_spreads", ("legs_daily",)),
    ("daily_means", "trailing_means", ("daily_spreads",)),
)
STAGING_ATTRIBUTES = tuple((name, attribute) for name, attribute, _ in STAGING)

# Staging tables written in folders per value of a column: observations by
# feed, so the spot path reads only the spot folder.
STAGING_PARTITIONS = {"observations": ("feed",)}


def read_staging(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored staging table, with its columns in their written order. The
    schema is declared because a partitioned table without rows has no file."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _levels() -> list[list[tuple[str, str]]]:
    """Staging tables grouped so that each group needs only earlier groups."""
    done: set[str] = set()
    levels = []
    pending = list(STAGING)
    while pending:
        ready = [(n, a) for n, a, deps in pending if set(deps) <= done]
        levels.append(ready)
        done |= {n for n, _ in ready}
        pending = [t for t in pending if t[0] not in done]
    return levels


def _settings_row(b: FuelBuild) -> DataFrame:
    s = b.settings
    return b.spark.createDataFrame(
        [(s.strict, s.min_week_obs, s.built_on)], "strict boolean, min_week_obs int, built_on date"
    )


def write_staging(b: FuelBuild, root: str) -> tuple[dict, FuelBuild]:
    """Write every staging table (replacing the previous ones) and the
    quarantine. Returns the staging tables read back from storage and a build
    whose tables read from them, so the checks and documents run on the stored
    data with the lineage cut at each table.

    Tables of one dependency level are independent, so they are written as
    concurrent Spark jobs. The current observations and the raw spot rows each
    parse the feed rows, which takes less than keeping all parsed rows does.
    """
    sb = FuelBuild(b.spark, b.inputs, b.settings, cut_lineage=False)
    stored = {}
    meta_path = _join(root, "staging", "build_meta")
    _settings_row(b).write.mode("overwrite").parquet(meta_path)
    stored["build_meta"] = b.spark.read.parquet(meta_path)

    def write(item: tuple[str, DataFrame, tuple]) -> None:
        path, df, partitions = item
        df.write.mode("overwrite").partitionBy(*partitions).parquet(path)

    with ThreadPoolExecutor(max_workers=8) as pool:
        quarantine = pool.submit(write, (_join(root, "quarantine"), sb.quarantine, ()))
        for level in _levels():
            planned = {name: getattr(sb, attribute) for name, attribute in level}
            list(pool.map(write, [(_join(root, "staging", n), df, STAGING_PARTITIONS.get(n, ())) for n, df in planned.items()]))
            for name, attribute in level:
                stored[name] = read_staging(b.spark, _join(root, "staging", name), planned[name].schema)
                sb.__dict__[attribute] = stored[name]
        quarantine.result()
    return stored, sb


def stored_build(spark: SparkSession, b: FuelBuild, stored: dict) -> FuelBuild:
    """A build whose staged tables read from ``stored`` (name to DataFrame)."""
    sb = FuelBuild(spark, b.inputs, b.settings, cut_lineage=False)
    for name, attribute in STAGING_ATTRIBUTES:
        if stored.get(name) is not None:
            sb.__dict__[attribute] = stored[name]
    return sb


def document_checks(lines: DataFrame, strict: bool) -> DataFrame:
    """All checks of stored documents (``publish.read_document_lines``) as (check, key)
    rows. ``strict`` is the setting of the build they belong to."""
    return document_faults(store_once(quality.line_facts(lines), "document-lines"), strict)


def document_faults(facts: DataFrame, strict: bool) -> DataFrame:
    """:func:`document_checks` of documents whose lines are known (``quality.line_facts``)."""
    spark = facts.sparkSession
    headers = facts.where("header IS NOT NULL").select("header.*")
    names = spark.createDataFrame([(n,) for n in documents.DOCUMENT_NAMES], "key string")
    stored = facts.select(F.regexp_extract("folder", r"[^/]+$", 0).alias("key")).distinct()
    stamps = names.join(headers.select(F.col("document").alias("key"), "meta.synthetic"), "key", "left")
    wrong = stamps.where(~F.col("synthetic").eqNullSafe(F.lit(not strict)))
    parts = [
        wrong.where((F.col("key") == documents.WEEKLY_MARGINS) & F.col("synthetic").isNotNull()).select(F.lit("VP").alias("check"), "key"),
        names.join(stored, "key", "left_anti").select(F.lit("V8").alias("check"), F.concat("key", F.lit(":missing")).alias("key")),
        quality.shape_faults(facts).select("check", F.concat_ws(":", "document", "fault").alias("key")),
        quality.array_faults(facts),
        quality.shared_axis_check(headers.where(F.col("document").isin(*documents.WEEKLY_DOCUMENTS))).select(
            "check", F.col("document").alias("key")
        ),
        quality.days_ascending_check(headers.where(F.col("document") == documents.DAILY_MARGINS)).select(
            "check", F.coalesce(F.col("position").cast("string"), F.lit("days")).alias("key")
        ),
        wrong.select(F.lit("V8b").alias("check"), "key"),
    ]
    return reduce(DataFrame.unionByName, parts)


def write_documents(b: FuelBuild, root: str) -> None:
    """The five documents of a build, each in its own folder below ``root``."""
    for doc in documents.all_documents(b):
        publish.write_document(doc, _join(root, doc.name))


def stored_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the documents stored below ``root``."""
    return publish.read_document_lines(spark, [_join(root, n) for n in documents.DOCUMENT_NAMES])


def document_check_report(lines: DataFrame, strict: bool) -> DataFrame:
    """Every document check in order with its count: position, check, n_violations."""
    order = tuple(c for c in quality.DOCUMENT_CHECK_ORDER if c != "VP")  # VP compares with the staging tables
    report = quality.check_report(document_checks(lines, strict), order)
    return report.select(F.col("seq").alias("position"), "check", "n_violations")


def run_build(spark: SparkSession, data_dir: str, root: str, settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Run a whole build into ``root`` and return its summary rows:
    (kind, name, status, n) with kind 'check' for every staging and document
    check (status 'pass' or 'fail') and kind 'document' for each dataset
    (status 'published', 'unchanged', 'withheld' or 'not built').

    A failing staging check stops the build before any document is built; a
    failing document check stops it before publication. Either way nothing
    is published, and the summary says why.
    """
    b = FuelBuild.load(spark, data_dir, settings)
    stored, sb = write_staging(b, root)

    report = quality.staging_check_report(sb, stored)
    report.write.mode("overwrite").parquet(_join(root, "report"))
    report = spark.read.parquet(_join(root, "report"))
    checks_part = report.select(
        F.lit("check").alias("kind"), F.col("check").alias("name"), "status", "n_violations", "seq"
    )
    error = report.select("error").first()
    if error is not None and error["error"] is not None:
        not_built = spark.createDataFrame(
            [("document", n, "not built", 0, 100 + i) for i, n in enumerate(documents.DOCUMENT_NAMES)],
            "kind string, name string, status string, n_violations bigint, seq int",
        )
        return checks_part.unionByName(not_built)

    candidate_root = _join(root, "candidate")
    write_documents(sb, candidate_root)
    doc_violations = document_checks(stored_lines(spark, candidate_root), settings.strict).groupBy("check").agg(F.count(F.lit(1)).alias("n"))
    doc_violations = doc_violations.collect()
    order = quality.DOCUMENT_CHECK_ORDER
    doc_rows = [("check", r["check"], "fail", r["n"], 50 + order.index(r["check"])) for r in doc_violations]
    if doc_rows:
        statuses = [("document", n, "not built", 0, 100 + i) for i, n in enumerate(documents.DOCUMENT_NAMES)]
    else:
        published = publish_documents(spark, candidate_root, _join(root, "published"), settings).collect()
        statuses = [("document", r["document"], r["status"], 0, 100 + i) for i, r in enumerate(published)]
    extra = spark.createDataFrame(doc_rows + statuses, "kind string, name string, status string, n_violations bigint, seq int")
    return checks_part.unionByName(extra)


def _lines_of(spark: SparkSession, root: str, names) -> DataFrame:
    """Document lines of the given documents under ``root``: document, ord, line."""
    out = None
    for name in names:
        path = _join(root, name)
        if not _exists(spark, path):
            continue
        raw = spark.read.text(path).select(F.col("value").alias("line"))
        typed = raw.select(
            F.lit(name).alias("document"),
            F.coalesce(F.get_json_object("line", "$.ord").cast("int"), F.lit(0)).alias("ord"),
            "line",
        )
        out = typed if out is None else out.unionByName(typed)
    if out is None:
        out = spark.createDataFrame([], publish.EMPTY_LINES_SCHEMA)
    return out


def _put_in_place(spark: SparkSession, finished: str, published: str) -> None:
    """Move a finished document to its published place as it is. The document
    that was there stays below ``replaced/`` beside it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = path(published)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(target.getParent())
    if files.exists(target):
        old = path(_join(target.getParent().getParent().toString(), "replaced", f"{target.getName()}-{uuid.uuid4().hex[:12]}"))
        files.mkdirs(old.getParent())
        if not files.rename(target, old):
            raise BuildFailed(f"cannot replace {published}")
    if not files.rename(path(finished), target):
        raise BuildFailed(f"cannot publish {published}")


def publish_documents(spark: SparkSession, candidate_root: str, published_root: str, settings: BuildSettings) -> DataFrame:
    """Publish the checked candidates: a synthetic build publishes nothing; a
    document unchanged apart from its stamp keeps the published file."""
    names = documents.DOCUMENT_NAMES
    new_lines = _lines_of(spark, candidate_root, names)
    old_lines = _lines_of(spark, published_root, names)
    changes = {r["document"]: r["changed"] for r in publish.changed_datasets(new_lines, old_lines).collect()}
    rows = []
    for name in names:
        changed = changes.get(name, True)
        if not settings.strict:
            status = "withheld"
        elif not changed:
            status = "unchanged"
        else:
            status = "published"
            _put_in_place(spark, _join(candidate_root, name), _join(published_root, name))
        rows.append((name, status))
    return spark.createDataFrame(rows, "document string, status string")


def stored_settings(spark: SparkSession, root: str) -> BuildSettings:
    """The settings a stored build was made with, from its build_meta table."""
    row = spark.read.parquet(_join(root, "staging", "build_meta")).first()
    if row is None:
        raise BuildFailed("stored build has no settings row")
    strict = True if row["strict"] is None else bool(row["strict"])
    return DEFAULT_SETTINGS.with_(strict=strict, min_week_obs=row["min_week_obs"], built_on=row["built_on"])


def reverify_build(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Rerun every check on a stored build, with the settings stored in the
    build itself, and return the ordered report (see
    :func:`priceseries.plans.quality.staging_check_report`). The document
    checks follow the staging checks and read the published files; a build
    that published nothing has none. A build with missing tables reports V1a
    before anything else runs."""
    stored = {}
    for name in quality.REQUIRED_TABLES:
        path = _join(root, "staging", name)
        stored[name] = spark.read.parquet(path) if _exists(spark, path) else None
    if any(df is None for df in stored.values()) or not all(
        c in stored["build_meta"].columns for c in quality.REQUIRED_COLUMNS["build_meta"]
    ):
        return quality.schema_check(spark, stored).select(
            F.lit(1).alias("seq"),
            "check",
            F.lit("fail").alias("status"),
            F.lit(1).cast("bigint").alias("n_violations"),
            F.concat_ws(".", "object", "missing").alias("first_keys"),
            F.lit("V1a").alias("error"),
        )
    settings = stored_settings(spark, root)
    b = FuelBuild.load(spark, data_dir, settings)
    sb = stored_build(spark, b, stored)
    report = quality.staging_check_report(sb, stored)
    published = _join(root, "published")
    if not _exists(spark, published):
        return report
    violations = document_checks(publish.read_document_lines(spark, _join(published, "*")), settings.strict)
    first = len(quality.STAGING_CHECK_ORDER) + 1
    return quality.with_first_failure(
        report.drop("error").unionByName(quality.check_report(violations, quality.DOCUMENT_CHECK_ORDER, first))
    )
