"""Paged feed files and exchange-rate CSV files to landed rows.

Feed pages are JSON envelopes, one object per file::

    {"response": {"total": "3", "data": [{"period": "2024-01-02", "series": "...",
                                          "value": 80.0, "units": "$/BBL"}, ...]}}

``value`` arrives as a JSON number or as a string, so every leaf is read as
text and typed later (:func:`priceseries.sources.feeds.clean_observations`).
Pages are spread over tasks by Spark; a page is one file.

Rate files are CSV exports whose columns come in different orders; they are
read per distinct header and united by column name, so a reordered file can
never shift a column.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField(
            "response",
            T.StructType(
                [
                    T.StructField("total", T.StringType()),
                    T.StructField(
                        "data",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("period", T.StringType()),
                                    T.StructField("series", T.StringType()),
                                    T.StructField("value", T.StringType()),
                                    T.StructField("units", T.StringType()),
                                ]
                            )
                        ),
                    ),
                ]
            ),
        )
    ]
)

# The page number of a feed page file: the digits before the extension.
PAGE_NUMBER_PATTERN = r"_([0-9]+)\.json$"


def read_feed_pages(
    spark: SparkSession, path_glob: str, feed: str, batch_id: int, landed_at: _dt.datetime
) -> DataFrame:
    """One row per element of ``response.data`` over all pages of one landing,
    shaped as landed feed rows: series, period, value, units, feed, batch_id,
    page_no, landed_at. A JSON number keeps its text (``80.0``)."""
    pages = spark.read.schema(ENVELOPE_SCHEMA).option("multiLine", True).json(path_glob)
    rows = pages.select(
        F.regexp_extract(F.col("_metadata.file_name"), PAGE_NUMBER_PATTERN, 1).cast("int").alias("page_no"),
        F.inline(F.coalesce(F.col("response.data"), F.array().cast(ENVELOPE_SCHEMA["response"].dataType["data"].dataType))),
    )
    return rows.select(
        "series",
        "period",
        "value",
        "units",
        F.lit(feed).alias("feed"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        "page_no",
        F.lit(landed_at).cast("timestamp").alias("landed_at"),
    )


def read_landed_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages below a landing folder laid out by landing facts::

        <root>/feed=<feed>/batch_id=<id>/landed_at=<microseconds since epoch>/page_no=<n>/<file>

    shaped as landed feed rows. The landing facts are partition folders, so
    a query that filters on feed or batch reads only those folders, and every
    page is read by some task in parallel.
    """
    pages = (
        spark.read.schema(ENVELOPE_SCHEMA)
        .option("multiLine", True)
        .option("basePath", root)
        .option("recursiveFileLookup", False)
        .json(f"{root.rstrip('/')}/feed=*/batch_id=*/landed_at=*/page_no=*")
    )
    data_type = ENVELOPE_SCHEMA["response"].dataType["data"].dataType
    rows = pages.select(
        F.col("feed").cast("string").alias("feed"),
        F.col("batch_id").cast("bigint").alias("batch_id"),
        F.col("page_no").cast("int").alias("page_no"),
        F.timestamp_micros(F.col("landed_at").cast("bigint")).alias("landed_at"),
        F.inline(F.coalesce(F.col("response.data"), F.array().cast(data_type))),
    )
    return rows.select("series", "period", "value", "units", "feed", "batch_id", "page_no", "landed_at")


def page_sizes(spark: SparkSession, path_glob: str) -> DataFrame:
    """Rows per page file and the envelope's declared total: file, page_no,
    n, total. A file whose envelope has no data array has n NULL."""
    pages = spark.read.schema(ENVELOPE_SCHEMA).option("multiLine", True).json(path_glob)
    return pages.select(
        F.col("_metadata.file_name").alias("file"),
        F.regexp_extract(F.col("_metadata.file_name"), PAGE_NUMBER_PATTERN, 1).cast("int").alias("page_no"),
        F.size("response.data").alias("n"),
        F.col("response.total").alias("total"),
    ).withColumn("n", F.when(F.col("n") >= 0, F.col("n")))


def _first_line(spark: SparkSession, path: str) -> str:
    """The header line of one file, read through the file system of the path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def read_rate_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Every rate CSV matching ``path_glob``, united by column name.

    Files are grouped by their header line and each group is read with its own
    header; columns a group lacks are NULL. Every column is text, and the
    file name is kept as ``source_file``. Only file names and header lines
    reach the driver.
    """
    listed = spark.read.format("binaryFile").load(path_glob).select("path").distinct().collect()
    groups: dict[str, list[str]] = {}
    for row in listed:
        groups.setdefault(_first_line(spark, row["path"]), []).append(row["path"])
    out = None
    for header, paths in sorted(groups.items()):
        names = [c.strip().strip('"') for c in header.split(",")]
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        part = spark.read.csv(paths, header=True, schema=schema, enforceSchema=False).withColumn(
            "source_file", F.col("_metadata.file_name")
        )
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        return spark.createDataFrame([], "source_file string")
    return out


def rate_rows_of(files: DataFrame) -> DataFrame:
    """Rate CSV columns mapped to landed rate rows: source_file, currency,
    time_period, obs_value (the three columns the ingest reads)."""
    return files.select(
        "source_file",
        F.col("CURRENCY").alias("currency"),
        F.col("TIME_PERIOD").alias("time_period"),
        F.col("OBS_VALUE").alias("obs_value"),
    )
