"""The manually kept gasoil leg."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from priceseries.functions.columns import iso_date, parse_decimal, trimmed

GASOIL_SCHEMA = T.StructType(
    [T.StructField("obs_date", T.DateType()), T.StructField("usd_per_tonne", T.DoubleType())]
)


def ingest_manual_gasoil(gasoil_rows: DataFrame) -> DataFrame:
    """Typed daily gasoil quotes without NULL prices; repeated dates stay."""
    return gasoil_rows.select(
        F.col("obs_date").cast("date").alias("obs_date"),
        F.col("usd_per_tonne").cast("double").alias("usd_per_tonne"),
    ).where(F.col("usd_per_tonne").isNotNull() & F.col("obs_date").isNotNull())


def read_manual_gasoil_csv(spark: SparkSession, path: str) -> DataFrame:
    """The daily leg of the CSV file kept by hand: a header ``obs_date,usd_per_tonne``,
    dates as YYYY-MM-DD, and lines of comment that start with ``#``.

    Lines without a price give no row. An absent file, or one without data lines, is
    an empty leg. A line with another number of fields, or with a date or a price that
    can't be read, fails the job: a misread quote would pass as a missing one.
    """
    text = T.StructType([T.StructField(name, T.StringType()) for name in GASOIL_SCHEMA.names])
    try:
        raw = spark.read.csv(path, schema=text, header=True, comment="#", mode="FAILFAST", enforceSchema=False)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], GASOIL_SCHEMA)
    day, price = iso_date(trimmed("obs_date")), parse_decimal("usd_per_tonne")
    unread = day.isNull() | (F.col("usd_per_tonne").isNotNull() & price.isNull())
    line = F.concat_ws(",", "obs_date", "usd_per_tonne")
    # In the filter, so that no later choice of columns can skip it.
    kept = F.when(unread, F.raise_error(F.concat(F.lit("gasoil line cannot be read: "), line)).cast("boolean")).otherwise(price.isNotNull())
    return raw.where(kept).select(day.alias("obs_date"), price.alias("usd_per_tonne"))
