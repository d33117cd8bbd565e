"""Decoding of European bulletin column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-match pattern of a member price column: country code, tax treatment
# named in the label, and product (euro95 is gasoline).
PRICE_LABEL_PATTERN = r"^([A-Z]{2})_price_(with|wo)_tax_(euro95|diesel)\z"

# Bulletin product names to the fuel names used everywhere else.
PRODUCT_FUELS = {"euro95": "gasoline", "diesel": "diesel"}

# Price sheets of a bulletin workbook and the tax treatment each one holds.
SHEET_TAX = {"Prices with taxes": "with", "Prices wo taxes": "wo"}


def label_matches(name) -> Column:
    name = F.col(name) if isinstance(name, str) else name
    return F.coalesce(name.rlike(PRICE_LABEL_PATTERN), F.lit(False))


def label_country(name) -> Column:
    name = F.col(name) if isinstance(name, str) else name
    return F.when(label_matches(name), F.regexp_extract(name, PRICE_LABEL_PATTERN, 1))


def label_tax(name) -> Column:
    name = F.col(name) if isinstance(name, str) else name
    return F.when(label_matches(name), F.regexp_extract(name, PRICE_LABEL_PATTERN, 2))


def label_fuel(name) -> Column:
    name = F.col(name) if isinstance(name, str) else name
    product = F.regexp_extract(name, PRICE_LABEL_PATTERN, 3)
    fuel = F.when(product == "euro95", F.lit("gasoline")).when(product == "diesel", F.lit("diesel"))
    return F.when(label_matches(name), fuel)


def sheet_tax(sheet) -> Column:
    sheet = F.col(sheet) if isinstance(sheet, str) else sheet
    expr = None
    for name, tax in SHEET_TAX.items():
        expr = F.when(sheet == name, F.lit(tax)) if expr is None else expr.when(sheet == name, F.lit(tax))
    return expr
