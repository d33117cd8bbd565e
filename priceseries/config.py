"""Build settings and physical constants shared by every job.

Dates that decide a result (the first axis week, the build date, "today") are
always passed in explicitly; no operator reads the wall clock.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace

# Physical conversion factors.
GALLONS_PER_BARREL = 42.0
BARRELS_PER_TONNE_GASOIL = 7.45
LITRES_PER_GALLON = 3.785411784
LITRES_PER_BARREL = 158.987294928  # 42 US gallons

# Day zero of spreadsheet day serials (serial 46244 is 2026-08-10).
EXCEL_DAY_ZERO = _dt.date(1899, 12, 30)

# Rows per full page of a paged feed; a complete landing ends with a short page.
FEED_PAGE_SIZE = 5000

# The core spot market: the only one with a gasoil leg.
CORE_MARKET = "HB000000"
# The focus country of the European bulletin views.
FOCUS_COUNTRY = "SE"

# Spot legs and survey fuels as they appear in the series catalogue.
SPOT_LEGS = ("ulsd", "brent", "wti")
SURVEY_FUELS = ("gasoline", "diesel")

# Currencies published with the weekly rates, and conversion targets.
PUBLISHED_CURRENCIES = ("USD", "SEK")
CONVERSION_TARGETS = ("EUR", "USD", "SEK")

# Decimal places at export: margins and levels, per-litre prices and rates.
MARGIN_DP = 2
PER_LITRE_DP = 4
RATE_DP = 4

# Default breakeven margin for the threshold view, USD per barrel.
DEFAULT_THRESHOLD = 25.0


@dataclass(frozen=True)
class BuildSettings:
    """The run facts of one build.

    ``start_week`` is the first Monday of every axis, ``built_on`` the build
    date that bounds the week axis, ``min_week_obs`` the coverage floor shared
    by weekly spot means and the 7-day trailing mean, ``strict`` whether the
    build is real (a non-strict build is synthetic and never published), and
    ``today`` the date freshness checks measure against.
    """

    start_week: _dt.date = _dt.date(2022, 1, 3)
    built_on: _dt.date = _dt.date(2026, 8, 19)
    min_week_obs: int = 3
    strict: bool = True
    today: _dt.date | None = None

    @property
    def build_week(self) -> _dt.date:
        """Monday on or before ``built_on``."""
        return self.built_on - _dt.timedelta(days=self.built_on.weekday())

    @property
    def as_of(self) -> _dt.date:
        """The date freshness is judged against (``today``, else ``built_on``)."""
        return self.today or self.built_on

    @property
    def generated(self) -> str:
        return self.built_on.isoformat()

    def with_(self, **changes) -> "BuildSettings":
        return replace(self, **changes)


DEFAULT_SETTINGS = BuildSettings()
