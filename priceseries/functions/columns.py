"""Parsing, date and rounding expressions used across the jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from priceseries.config import EXCEL_DAY_ZERO

# A period is usable only when written exactly as YYYY-MM-DD.
_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A decimal number: optional sign, digits, optional point followed by digits.
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A positive decimal number (no sign allowed besides an optional plus).
_POSITIVE_DECIMAL_PATTERN = r"^[+]?[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around numbers: blank, tab, line breaks, form feed.
_WHITE_SPACE = " \t\n\r\f\u000b"


def trimmed(c) -> Column:
    """Text with leading and trailing white space removed."""
    return F.btrim(_col(c), F.lit(_WHITE_SPACE))


def is_iso_date_text(c) -> Column:
    """True when the text is a real calendar date written exactly YYYY-MM-DD.

    Impossible days (the 31st of February) and any padding, time part or other
    order are rejected. NULL text gives false.
    """
    return F.coalesce(iso_date(c).isNotNull(), F.lit(False))


def iso_date(c) -> Column:
    """The date written by strict YYYY-MM-DD text, else NULL.

    The pattern admits only the exact shape; the cast then rejects impossible
    days. Casting text to a date is a fixed-format parse, far cheaper per row
    than a pattern-driven date formatter.
    """
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE_PATTERN), c.try_cast("date"))


def decimal_text(c) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return F.coalesce(trimmed(c).rlike(_DECIMAL_PATTERN), F.lit(False))


def parse_decimal(c) -> Column:
    """The number written by the trimmed text, as double; NULL, '', 'NA', '.',
    'n.a.' and any other non-numeric text give NULL."""
    t = trimmed(c)
    return F.when(decimal_text(c), t.try_cast("double"))


def parse_positive_decimal(c) -> Column:
    """As :func:`parse_decimal`, but only strictly positive numbers survive."""
    t = trimmed(c)
    v = t.try_cast("double")
    return F.when(F.coalesce(t.rlike(_POSITIVE_DECIMAL_PATTERN), F.lit(False)) & (v > 0), v)


def monday_of(c) -> Column:
    """Monday on or before the date: the key of its ISO week."""
    return F.trunc(_col(c), "week")


def round_half_away(c, dp: int) -> Column:
    """Round half away from zero at ``dp`` decimals.

    Halves are judged on the shortest decimal text of the double, so 1.005
    rounds to 1.01 and -1.005 to -1.01. NULL stays NULL.
    """
    return F.round(_col(c), dp)


def summable(c) -> Column:
    """The value as a decimal whose sums are exact, NULL from 1e15 on."""
    c = _col(c)
    return F.when(F.abs(c) < 1e15, c.try_cast("decimal(38,18)"))


def exact_mean(c, exact: Column | None = None) -> Column:
    """Arithmetic mean summed in decimal, so the result does not depend on the
    order in which partitions and rows are added. A group that holds a value
    too large for that is summed in double. ``exact`` is :func:`summable` of the
    value where that is known already."""
    c = _col(c)
    exact = summable(c) if exact is None else exact
    return F.when(F.count(exact) == F.count(c), F.avg(exact).cast("double")).otherwise(F.avg(c))


def excel_serial_to_date(c, day_zero: _dt.date = EXCEL_DAY_ZERO) -> Column:
    """Spreadsheet day serial text to a date: day zero plus the number rounded
    half away from zero. Text that is not a number gives NULL."""
    n = parse_decimal(c)
    days = F.round(n, 0).try_cast("int")
    return F.date_add(F.lit(day_zero), days)
