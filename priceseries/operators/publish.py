"""Packing, documents, publication guards and change detection.

A published document is a header (``meta`` and the axis) plus one body entry
per series, each entry holding a value array aligned position by position
with the axis. Documents are written as JSON lines: the header line first,
then one line per series and a closing line, so writing and reading a document
is spread over tasks and never passes the whole document through one task or
the driver. A document that was cut short lacks its closing line. Axes are
bounded by their date span, so the header row is small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON options that keep explicit nulls (absent optional fields and NULL
# array elements alike).
JSON_OPTIONS = {"ignoreNullFields": "false"}


# The place of the closing line, behind every series.
LAST_ORD = 2**31 - 1


@dataclass(frozen=True)
class Source:
    """Where data come from: who publishes them, under which terms, and which
    series are used (a star stands for every market or area)."""

    name: str
    url: str
    licence: str
    series: tuple[str, ...]


@dataclass
class Document:
    """One published dataset: ``header`` has one row (document, axis_name,
    axis, meta); ``body`` one row per entry (document, ord, entry)."""

    name: str
    header: DataFrame
    body: DataFrame


def pack_rates(rates_weekly: DataFrame, currencies) -> DataFrame:
    """One week-ordered rate array per listed currency; NULL (not an empty
    array) when a currency has no rows. Columns: currency, rates."""
    spark = rates_weekly.sparkSession
    wanted = spark.createDataFrame([(c,) for c in currencies], "currency string")
    packed = rates_weekly.groupBy("currency").agg(
        F.array_sort(F.collect_list(F.struct(F.col("week_start").alias("d"), F.col("per_eur").alias("v")))).alias("_a")
    )
    return F.broadcast(wanted).join(packed, "currency", "left").select(
        "currency", F.transform("_a", lambda e: e["v"]).alias("rates")
    )


def axis_array(axis: DataFrame, date_col: str) -> DataFrame:
    """The axis as one sorted array of ISO date strings (one row)."""
    return axis.agg(F.array_sort(F.collect_list(F.date_format(date_col, "yyyy-MM-dd"))).alias("axis"))


def _source_struct(source: Source):
    texts = [F.lit(getattr(source, name)).alias(name) for name in ("name", "url", "licence")]
    return F.struct(*texts, F.array(*map(F.lit, source.series)).alias("series"))


def meta_struct(generated, synthetic, sources, note: str | None = None, formulae: dict | None = None):
    """The provenance block of a document."""
    fields = [
        F.lit(generated).alias("generated"),
        F.lit(synthetic).cast("boolean").alias("synthetic"),
        F.array(*map(_source_struct, sources)).alias("sources"),
    ]
    if formulae is not None:
        fields.append(F.struct(*[F.lit(v).alias(k) for k, v in formulae.items()]).alias("formulae"))
    fields.append(F.lit(note).cast("string").alias("note"))
    return F.struct(*fields)


def make_header(name: str, axis: DataFrame, date_col: str, axis_name: str, meta) -> DataFrame:
    return axis_array(axis, date_col).select(
        F.lit(name).alias("document"), F.lit(axis_name).alias("axis_name"), "axis", meta.alias("meta")
    )


def make_body(name: str, packed: DataFrame, entry_cols, order_cols) -> DataFrame:
    """Body rows with a 1-based ``ord`` from ``order_cols``, which name a series.
    Only these names are numbered in one place; the arrays stay spread over tasks."""
    keys = [F.col(c).alias(f"_key{i}") for i, c in enumerate(order_cols)]
    names = packed.select(*keys).distinct()
    numbered = names.withColumn("_place", F.row_number().over(Window.orderBy(*names.columns)))
    body = packed.select(*keys, F.struct(*entry_cols).alias("entry")).alias("body")
    same = [F.col(f"body.{k}").eqNullSafe(F.col(f"numbered.{k}")) for k in names.columns]
    return body.join(numbered.alias("numbered"), same).select(
        F.lit(name).alias("document"), F.col("_place").cast("int").alias("ord"), "entry"
    )


def header_line(document, meta, axis_name=None, axis=None):
    """The JSON text of a document's header."""
    parts = {"document": document, "meta": meta, "axis_name": axis_name, "axis": axis}
    fields = [c.alias(name) for name, c in parts.items() if c is not None]
    return F.to_json(F.struct(F.lit("header").alias("kind"), *fields), JSON_OPTIONS)


def document_lines(doc: Document) -> DataFrame:
    """JSON text lines of a document with their position: (document, ord, line).
    The header has ord 0, the closing line LAST_ORD."""
    head = doc.header.select(
        "document",
        F.lit(0).alias("ord"),
        header_line(*map(F.col, ("document", "meta", "axis_name", "axis"))).alias("line"),
    )
    body = doc.body.select(
        "document",
        "ord",
        F.to_json(F.struct(F.lit("entry").alias("kind"), F.col("ord"), F.col("entry")), JSON_OPTIONS).alias("line"),
    )
    last = F.struct(F.lit("end").alias("kind"), F.lit(LAST_ORD).alias("ord"))
    end = doc.header.select("document", F.lit(LAST_ORD).alias("ord"), F.to_json(last).alias("line"))
    return head.unionByName(body).unionByName(end)


def write_document(doc: Document, path: str) -> None:
    """Write a document as ordered JSON lines into the folder ``path``."""
    document_lines(doc).orderBy("ord").select("line").write.mode("overwrite").text(path)


def read_document_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw lines of written documents with no schema, so a malformed document
    can still be diagnosed: (folder, json, text) with ``json`` a parsed variant
    (NULL when a line is not JSON). A document may have several files, so its
    lines are told apart by their folder."""
    raw = spark.read.text(path)
    return raw.select(F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder"), F.try_parse_json("value").alias("json"), F.col("value").alias("text"))


HEADER_SCHEMA = """kind string, document string, axis_name string, axis array<string>,
    meta struct<generated:string, synthetic:boolean, note:string,
        sources:array<struct<name:string, url:string, licence:string, series:array<string>>>>"""


def header_of(text: str):
    """The header that a document line holds, NULL for other lines. Those without the
    word are not parsed."""
    parsed = F.from_json(F.when(F.contains(F.col(text), F.lit("header")), F.col(text)), HEADER_SCHEMA)
    return F.when(parsed["kind"] == "header", parsed)


def parse_header(lines: DataFrame) -> DataFrame:
    """The header lines of read documents as typed rows."""
    return lines.select(header_of("text").alias("h")).where("h IS NOT NULL").select("h.*")


def unpack_series(header: DataFrame, body: DataFrame, keys, position_col: str = "position", date_col: str = "week_start") -> DataFrame:
    """Position-aligned series back into long rows: keys, position (0-based),
    the axis date at that position, and the value as stored.

    NULL elements stay NULL; an empty array yields no rows. The axis is
    exploded with its positions and joined on position; it is bounded by its
    date span and is broadcast. ``body`` has columns keys + values.
    """
    keys = list(keys)
    axis = header.select(F.posexplode("axis").alias("_pos", "_d")).select(
        F.col("_pos").cast("int").alias(position_col), F.to_date("_d").alias(date_col)
    )
    exploded = body.select(*keys, F.posexplode("values").alias("_pos", "value")).select(
        *keys, F.col("_pos").cast("int").alias(position_col), "value"
    )
    return exploded.join(F.broadcast(axis), position_col, "left").select(*keys, position_col, date_col, "value")


def content_hashes(lines: DataFrame) -> DataFrame:
    """Hash of every document line with the generation stamp removed:
    (document, ord, h). Used to detect datasets whose content is unchanged."""
    stamp_free = F.regexp_replace("line", r'"generated":"[^"]*"', '"generated":null')
    return lines.select("document", "ord", F.sha2(stamp_free, 256).alias("h"))


def changed_datasets(new_lines: DataFrame, previous_lines: DataFrame) -> DataFrame:
    """Per document: whether its content differs from the previous
    publication apart from the generation stamp. Line hashes are compared
    with a full outer join on (document, ord), so a document of any size is
    compared in parallel. Columns: document, changed, n_diff."""
    n = content_hashes(new_lines).withColumnRenamed("h", "h_new")
    p = content_hashes(previous_lines).withColumnRenamed("h", "h_old")
    j = n.join(p, ["document", "ord"], "full_outer")
    diff = ~F.col("h_new").eqNullSafe(F.col("h_old"))
    return j.groupBy("document").agg(
        F.count_if(diff).alias("n_diff"),
        F.max(F.col("h_new").isNotNull()).alias("_in_new"),
    ).where(F.col("_in_new")).select("document", (F.col("n_diff") > 0).alias("changed"), "n_diff")


def guard_synthetic_publish(build_runs: DataFrame) -> DataFrame:
    """Whether each run's output may replace published data.

    strict defaults to true; synthetic = not strict; valid = min_week_obs is
    present and at least 1; publishable = valid and not synthetic; reason is
    'invalid', 'synthetic' or 'ok' in that precedence.
    """
    strict = F.coalesce(F.col("strict"), F.lit(True))
    synthetic = ~strict
    valid = F.coalesce(F.col("min_week_obs") >= 1, F.lit(False))
    return build_runs.select(
        "run_id",
        "built_on",
        synthetic.alias("synthetic"),
        valid.alias("valid"),
        (valid & ~synthetic).alias("publishable"),
        F.when(~valid, F.lit("invalid")).when(synthetic, F.lit("synthetic")).otherwise(F.lit("ok")).alias("reason"),
    )


def store_build_meta(meta: DataFrame, path: str) -> DataFrame:
    """Write the facts of each run into a folder of its own and read them back."""
    meta.write.partitionBy("run_id").parquet(path)
    return meta.sparkSession.read.schema(meta.schema).parquet(path).select(*meta.columns)


class BuildMetaError(ValueError):
    """Raised when build settings are invalid (for example no min_week_obs)."""


def build_meta_rows(build_runs: DataFrame) -> DataFrame:
    """Frozen run facts of every run: run_id, built_on, strict (NULL is true),
    min_week_obs, generated (built_on as YYYY-MM-DD)."""
    return build_runs.select(
        "run_id",
        "built_on",
        F.coalesce(F.col("strict"), F.lit(True)).alias("strict"),
        F.col("min_week_obs").cast("int").alias("min_week_obs"),
        F.date_format("built_on", "yyyy-MM-dd").alias("generated"),
    )


def record_build_meta(build_runs: DataFrame, run_id: int) -> DataFrame:
    """The one-row run facts of ``run_id``; fails when the run is unknown or
    has no min_week_obs. The check reads one small aggregate row."""
    meta = build_meta_rows(build_runs.where(F.col("run_id") == F.lit(run_id)))
    stats = meta.agg(F.count(F.lit(1)).alias("n"), F.count("min_week_obs").alias("k")).first()
    if stats["n"] == 0:
        raise BuildMetaError(f"unknown run_id {run_id}")
    if stats["k"] < stats["n"]:
        raise BuildMetaError(f"run {run_id}: min_week_obs is missing")
    return meta


EMPTY_LINES_SCHEMA = T.StructType(
    [T.StructField("document", T.StringType()), T.StructField("ord", T.IntegerType()), T.StructField("line", T.StringType())]
)
