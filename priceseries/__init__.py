"""priceseries: weekly and daily fuel-price analytics on Spark DataFrames.

The library turns landed price feeds (paged spot and survey rows, European
bulletin workbook cells, exchange-rate CSV rows and manually kept gasoil
quotes) into checked, axis-aligned datasets: weekly and daily refining margins,
pump prices per country and US area, and weekly exchange rates.

Layout:

* ``functions``  column-level helpers (strict parsing, rounding, units, weeks)
* ``sources``    readers of the landed inputs and the first typed observations
* ``operators``  reusable DataFrame operators (axes, means, as-of join, windows,
                 pricing, views, packing, checks)
* ``plans``      composed jobs: staging, the five published datasets, checks,
                 the full build and re-verification
* ``streaming``  continuous ingest and batch-wise upserts of observations
"""

from priceseries.config import BuildSettings, DEFAULT_SETTINGS

__all__ = ["BuildSettings", "DEFAULT_SETTINGS"]
