"""European price bulletin workbooks, as landed cells, to tidy prices.

Each edition is one workbook. In both price sheets row 1 names the columns,
rows 2 and 3 hold product labels and units, and data rows start at row 4 with
the week's Monday as a day serial in column A. Column order differs between
sheets and editions, so every lookup is keyed by (file, sheet, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceseries.functions.columns import excel_serial_to_date, parse_decimal
from priceseries.functions.labels import (
    SHEET_TAX,
    label_country,
    label_fuel,
    label_matches,
    label_tax,
    sheet_tax,
)

FIRST_DATA_ROW = 4


def price_sheet_cells(workbook_cells: DataFrame) -> DataFrame:
    """Cells of the two price sheets; other sheets (such as notes) drop."""
    return workbook_cells.where(F.col("sheet").isin(*SHEET_TAX.keys()))


def column_names(cells: DataFrame) -> DataFrame:
    """Row-1 text per (file, sheet, col)."""
    return cells.where(F.col("row_no") == 1).select("file", "sheet", "col", F.col("text").alias("name"))


def row_dates(cells: DataFrame) -> DataFrame:
    """Column-A day serial of each data row as a date (NULL for text)."""
    return cells.where((F.col("col") == "A") & (F.col("row_no") >= FIRST_DATA_ROW)).select(
        "file", "sheet", "row_no", excel_serial_to_date("text").alias("obs_date")
    )


def excel_serial_dates(workbook_cells: DataFrame) -> DataFrame:
    """Column-A cells of the data rows of both price sheets with their date."""
    return row_dates(price_sheet_cells(workbook_cells))


def parse_price_labels(workbook_cells: DataFrame) -> DataFrame:
    """Distinct row-1 names of the price sheets, decoded.

    Columns: name, matched, cc, fuel, label_tax.
    """
    names = column_names(price_sheet_cells(workbook_cells)).select("name").distinct()
    return names.select(
        "name",
        label_matches("name").alias("matched"),
        label_country("name").alias("cc"),
        label_fuel("name").alias("fuel"),
        label_tax("name").alias("label_tax"),
    )


def attach_bulletin_headers(workbook_cells: DataFrame) -> DataFrame:
    """Each data cell (row 4 on, not column A or B) with its column name and
    its row date. Columns: file, sheet, row_no, col, name, obs_date, text."""
    cells = price_sheet_cells(workbook_cells)
    data = cells.where((F.col("row_no") >= FIRST_DATA_ROW) & ~F.col("col").isin("A", "B"))
    return (
        data.join(column_names(cells), ["file", "sheet", "col"], "left")
        .join(row_dates(cells), ["file", "sheet", "row_no"], "left")
        .select("file", "sheet", "row_no", "col", "name", "obs_date", "text")
    )


def keep_members(labelled: DataFrame, members: DataFrame, cc_col: str = "cc") -> DataFrame:
    """Rows whose country is exactly a declared member; the member list is
    fixed at 27 rows, so it is broadcast."""
    return labelled.join(F.broadcast(members.select(F.col("cc").alias(cc_col))), cc_col, "left_semi")


def bulletin_member_cells(workbook_cells: DataFrame, members: DataFrame) -> DataFrame:
    """Data cells whose name is a member price column: file, sheet, row_no, col, cc."""
    cells = attach_bulletin_headers(workbook_cells).where(label_matches("name"))
    return keep_members(cells.withColumn("cc", label_country("name")), members).select(
        "file", "sheet", "row_no", "col", "cc"
    )


def ingest_price_bulletin(workbook_cells: DataFrame, members: DataFrame) -> DataFrame:
    """Tidy member pump prices: file, obs_date, cc, fuel, tax, eur_per_l.

    Tax comes from the sheet, not from the name. A week printed twice or
    restated by several editions stays as several rows.
    """
    cells = attach_bulletin_headers(workbook_cells).where(label_matches("name"))
    typed = cells.select(
        "file",
        "obs_date",
        label_country("name").alias("cc"),
        label_fuel("name").alias("fuel"),
        sheet_tax("sheet").alias("tax"),
        (parse_decimal("text") / F.lit(1000.0)).alias("eur_per_l"),
    ).where(F.col("obs_date").isNotNull() & F.col("eur_per_l").isNotNull())
    return keep_members(typed, members).select("file", "obs_date", "cc", "fuel", "tax", "eur_per_l")


def rejected_bulletin_files(workbook_cells: DataFrame) -> DataFrame:
    """Editions with no row-1 name in either price sheet (for example an
    error page saved under a workbook name). Column: file."""
    files = workbook_cells.select("file").distinct()
    named = column_names(price_sheet_cells(workbook_cells)).select("file").distinct()
    return files.join(named, "file", "left_anti")


def audit_bulletin_files(workbook_cells: DataFrame, prices: DataFrame, members: DataFrame) -> DataFrame:
    """One row per edition: file, accepted (its price sheets name their columns),
    n_prices, n_dates, first_date, last_date, and missing_members, the countries it
    has no price of. ``prices`` are those of :func:`ingest_price_bulletin`, which
    takes none from a rejected edition, as its cells have no names."""
    found = prices.groupBy("file").agg(
        F.count("*").alias("n_prices"),
        F.countDistinct("obs_date").alias("n_dates"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.collect_set("cc").alias("found"),
    )
    rejected = rejected_bulletin_files(workbook_cells).withColumn("rejected", F.lit(True))
    every = members.agg(F.sort_array(F.collect_set("cc")).alias("every"))
    files = workbook_cells.select("file").distinct().join(rejected, "file", "left").join(found, "file", "left")
    none = F.array().cast("array<string>")
    return files.crossJoin(F.broadcast(every)).select(
        "file",
        F.col("rejected").isNull().alias("accepted"),
        F.coalesce("n_prices", F.lit(0)).cast("long").alias("n_prices"),
        F.coalesce("n_dates", F.lit(0)).cast("long").alias("n_dates"),
        "first_date",
        "last_date",
        F.array_except("every", F.coalesce("found", none)).alias("missing_members"),
    )
