"""Column-level helpers: built-in Spark expressions only, so every caller
stays inside whole-stage code generation."""

from priceseries.functions.columns import (
    decimal_text,
    excel_serial_to_date,
    exact_mean,
    iso_date,
    is_iso_date_text,
    monday_of,
    parse_decimal,
    parse_positive_decimal,
    round_half_away,
    trimmed,
)
from priceseries.functions.units import convert_unit, per_barrel_from_gallon, per_barrel_from_tonne

__all__ = [
    "decimal_text",
    "excel_serial_to_date",
    "exact_mean",
    "iso_date",
    "is_iso_date_text",
    "monday_of",
    "parse_decimal",
    "parse_positive_decimal",
    "round_half_away",
    "trimmed",
    "convert_unit",
    "per_barrel_from_gallon",
    "per_barrel_from_tonne",
]
