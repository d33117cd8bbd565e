"""Daily reference exchange rates (units of a currency per 1 EUR)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceseries.functions.columns import iso_date, parse_positive_decimal


def ingest_exchange_rates(rate_rows: DataFrame) -> DataFrame:
    """One rate per (currency, rate_date) from CSV rows united by column name.

    Blank, 'NaN' and other non-numeric or non-positive rates drop. Overlapping
    files repeat a day; repeats must agree, the largest value is kept and
    ``n_rows`` counts them. Columns: currency, rate_date, per_eur, n_rows.
    """
    typed = rate_rows.select(
        "currency",
        iso_date("time_period").alias("rate_date"),
        parse_positive_decimal("obs_value").alias("per_eur"),
    ).where(F.col("rate_date").isNotNull() & F.col("per_eur").isNotNull())
    return typed.groupBy("currency", "rate_date").agg(
        F.max("per_eur").alias("per_eur"), F.count(F.lit(1)).alias("n_rows")
    )
