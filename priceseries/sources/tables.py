"""Landed input tables, one Parquet dataset each, read with declared columns.

A folder of landed inputs holds ``feed_rows``, ``series_catalog``,
``workbook_cells``, ``rate_rows``, ``gasoil_rows``, ``members`` and
``build_runs``. Only the columns a job selects are read (Parquet column
pruning), and filters reach the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLE_NAMES = (
    "feed_rows",
    "series_catalog",
    "workbook_cells",
    "rate_rows",
    "gasoil_rows",
    "members",
    "build_runs",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def with_instant_timestamps(df: DataFrame) -> DataFrame:
    """Landing times are UTC instants; Parquet files written without the
    UTC flag read as zone-less timestamps. Cast those to instants (the
    session zone is UTC, so the value is unchanged)."""
    if not any(isinstance(f.dataType, T.TimestampNTZType) for f in df.schema.fields):
        return df
    return df.select(
        *[
            df[f.name].cast("timestamp").alias(f.name) if isinstance(f.dataType, T.TimestampNTZType) else df[f.name]
            for f in df.schema.fields
        ]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table of ``data_dir``."""
    return with_instant_timestamps(spark.read.parquet(table_path(data_dir, name)))


@dataclass
class Inputs:
    """The landed inputs of one build, as lazy DataFrames."""

    feed_rows: DataFrame
    series_catalog: DataFrame
    workbook_cells: DataFrame
    rate_rows: DataFrame
    gasoil_rows: DataFrame
    members: DataFrame
    build_runs: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        return cls(**{name: read_table(spark, data_dir, name) for name in TABLE_NAMES})
