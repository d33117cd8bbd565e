"""Unit conversions. Divisions stay divisions so that round trips are exact
to the last bit wherever the factors allow it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from priceseries.config import (
    BARRELS_PER_TONNE_GASOIL,
    GALLONS_PER_BARREL,
    LITRES_PER_BARREL,
    LITRES_PER_GALLON,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def per_barrel_from_gallon(c) -> Column:
    """Price per US gallon to price per barrel (42 gallons)."""
    return _col(c) * F.lit(GALLONS_PER_BARREL)


def per_barrel_from_tonne(c) -> Column:
    """Gasoil price per tonne to price per barrel (7.45 barrels a tonne)."""
    return _col(c) / F.lit(BARRELS_PER_TONNE_GASOIL)


_FACTORS = {
    ("gal", "bbl"): ("mul", GALLONS_PER_BARREL),
    ("bbl", "gal"): ("div", GALLONS_PER_BARREL),
    ("t", "bbl"): ("div", BARRELS_PER_TONNE_GASOIL),
    ("1000l", "l"): ("div", 1000.0),
    ("gal", "l"): ("div", LITRES_PER_GALLON),
    ("l", "gal"): ("mul", LITRES_PER_GALLON),
    ("bbl", "l"): ("div", LITRES_PER_BARREL),
}


def convert_unit(c, from_unit: str, to_unit: str) -> Column:
    """Convert a price per ``from_unit`` into a price per ``to_unit``.

    Supported: gal->bbl, bbl->gal, t->bbl, 1000l->l, gal->l, l->gal, bbl->l.
    """
    if from_unit == to_unit:
        return _col(c)
    try:
        op, factor = _FACTORS[(from_unit, to_unit)]
    except KeyError:
        raise ValueError(f"no conversion from {from_unit} to {to_unit}") from None
    return _col(c) * F.lit(factor) if op == "mul" else _col(c) / F.lit(factor)
