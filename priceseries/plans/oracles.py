"""Independent DuckDB SQL for the jobs whose result plain SQL can state.

Each statement runs over the landed tables registered as views under their
own names (feed_rows, series_catalog, workbook_cells, rate_rows, gasoil_rows,
members, build_runs) with the default build settings: first axis week
2022-01-03, build date 2026-08-19, coverage floor 3. The tests run the Spark
job and the statement over the same tables and compare the two results.

The statements share named steps (``STEPS``): every step is one CTE, and a
statement names the steps it needs, in dependency order. Rounding half away
from zero on the shortest decimal text of a double is spelt out with a cast
through text, because that is the rule published values follow.
"""

from __future__ import annotations

# Build settings the statements assume (the library defaults).
START_WEEK = "DATE '2022-01-03'"
BUILT_ON = "DATE '2026-08-19'"
MIN_WEEK_OBS = 3


def _round(expr: str, dp: int) -> str:
    """Half away from zero on the shortest decimal text of a double."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,20)), {dp}) AS DOUBLE)"


def _scaled(expr: str) -> str:
    """A double as the integer count of 1e-18 units its shortest text writes."""
    return f"CAST(replace(CAST(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)) AS VARCHAR), '.', '') AS HUGEINT)"


def _ratio(total: str, n: str) -> str:
    """total / n (total in 1e-18 units) rounded half away from zero at 18
    decimals, then read as the nearest double: no step goes through binary
    floating point before the end."""
    q = f"((abs({total}) * 2 + {n}) // (2 * {n}))"
    text = (
        f"(CASE WHEN {total} < 0 THEN '-' ELSE '' END || CAST({q} // 1000000000000000000 AS VARCHAR) || '.' || "
        f"lpad(CAST({q} % 1000000000000000000 AS VARCHAR), 18, '0'))"
    )
    return f"(CASE WHEN {n} > 0 THEN CAST({text} AS DOUBLE) END)"


def _mean(expr: str) -> str:
    """Arithmetic mean summed exactly, independent of row order."""
    return _ratio(f"sum({_scaled(expr)})", f"count({expr})")


_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_DECIMAL = r"'[+-]?[0-9]+(\.[0-9]+)?'"
_POSITIVE = r"'[+]?[0-9]+(\.[0-9]+)?'"
_ISO_DATE = "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL"

STEPS: dict[str, str] = {
    # feed rows that parse: strict ISO period on or after the start week, numeric value
    "clean": f"""
        SELECT series, feed, batch_id, landed_at,
               CAST(try_strptime(period, '%Y-%m-%d') AS DATE) AS obs_date,
               CAST({_TRIM.format(c='value')} AS DOUBLE) AS value
        FROM feed_rows
        WHERE {_ISO_DATE.format(c='period')}
          AND regexp_full_match({_TRIM.format(c='value')}, {_DECIMAL})
          AND CAST(try_strptime(period, '%Y-%m-%d') AS DATE) >= {START_WEEK}""",
    # current observations: the latest landing per (series, obs_date)
    "obs": """
        SELECT series, feed, obs_date, value, batch_id, landed_at, n_rows FROM (
          SELECT *, row_number() OVER (PARTITION BY series, obs_date
                                       ORDER BY landed_at DESC, batch_id DESC, value DESC) AS rn,
                    count(*) OVER (PARTITION BY series, obs_date) AS n_rows
          FROM clean) WHERE rn = 1""",
    "spot_cat": """
        SELECT series, code AS market, leg FROM series_catalog
        WHERE feed = 'spot' AND leg IN ('ulsd', 'brent', 'wti')""",
    "markets": "SELECT DISTINCT market FROM spot_cat",
    "spot_legs": """
        SELECT c.market, c.leg, o.series, o.obs_date, o.value
        FROM obs o JOIN spot_cat c ON o.series = c.series WHERE o.feed = 'spot'""",
    "us_raw": """
        SELECT o.series, c.leg AS fuel, o.obs_date, date_trunc('week', o.obs_date)::DATE AS week_start,
               o.value AS usd_per_gal
        FROM obs o JOIN series_catalog c ON o.series = c.series WHERE c.geo = 'national'""",
    "reg_raw": """
        SELECT o.series, c.code, c.label, c.geo, c.leg AS fuel, o.obs_date,
               date_trunc('week', o.obs_date)::DATE AS week_start, o.value AS usd_per_gal
        FROM obs o JOIN series_catalog c ON o.series = c.series WHERE c.geo IN ('state', 'padd')""",
    # bulletin workbooks
    "sheet_cells": """
        SELECT *, CASE sheet WHEN 'Prices with taxes' THEN 'with' ELSE 'wo' END AS tax
        FROM workbook_cells WHERE sheet IN ('Prices with taxes', 'Prices wo taxes')""",
    "col_names": "SELECT file, sheet, col, text AS name FROM sheet_cells WHERE row_no = 1",
    "row_dates": f"""
        SELECT file, sheet, row_no,
               CASE WHEN regexp_full_match({_TRIM.format(c='text')}, {_DECIMAL})
                    THEN DATE '1899-12-30' + CAST(round(CAST({_TRIM.format(c='text')} AS DECIMAL(38,6)), 0) AS INTEGER)
               END AS obs_date
        FROM sheet_cells WHERE col = 'A' AND row_no >= 4""",
    "headed": """
        SELECT c.file, c.sheet, c.row_no, c.col, n.name, d.obs_date, c.text, c.tax
        FROM sheet_cells c
        LEFT JOIN col_names n USING (file, sheet, col)
        LEFT JOIN row_dates d USING (file, sheet, row_no)
        WHERE c.row_no >= 4 AND c.col NOT IN ('A', 'B')""",
    "member_cells": """
        SELECT h.*, regexp_extract(h.name, '^([A-Z]{2})_price_(with|wo)_tax_(euro95|diesel)$', 1) AS cc,
               CASE regexp_extract(h.name, '^([A-Z]{2})_price_(with|wo)_tax_(euro95|diesel)$', 3)
                    WHEN 'euro95' THEN 'gasoline' ELSE 'diesel' END AS fuel
        FROM headed h
        WHERE regexp_full_match(h.name, '[A-Z]{2}_price_(with|wo)_tax_(euro95|diesel)')
          AND regexp_extract(h.name, '^([A-Z]{2})_', 1) IN (SELECT cc FROM members)""",
    "bulletin": f"""
        SELECT file, obs_date, cc, fuel, tax, CAST({_TRIM.format(c='text')} AS DOUBLE) / 1000.0 AS eur_per_l
        FROM member_cells
        WHERE obs_date IS NOT NULL AND regexp_full_match({_TRIM.format(c='text')}, {_DECIMAL})""",
    # the week axis
    "axis": f"""
        SELECT CAST(w AS DATE) AS week_start FROM (
          SELECT greatest(date_trunc('week', {BUILT_ON})::DATE - 7,
                          least(coalesce(max(week_start), DATE '1900-01-01'), date_trunc('week', {BUILT_ON})::DATE)) AS hi
          FROM (SELECT week_start FROM us_raw UNION ALL SELECT week_start FROM reg_raw
                UNION ALL SELECT date_trunc('week', obs_date)::DATE FROM bulletin)) b,
        LATERAL unnest(generate_series(CAST({START_WEEK} AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 7 DAY)) t(w)""",
    # weekly spot legs with the coverage floor
    "wlegs": f"""
        SELECT market, leg, date_trunc('week', obs_date)::DATE AS week_start,
               CASE WHEN count(value) >= {MIN_WEEK_OBS} THEN {_mean('value')} END AS value, count(value) AS n_obs
        FROM spot_legs GROUP BY ALL""",
    "wpivot": """
        SELECT m.market, a.week_start,
               max(CASE WHEN l.leg = 'ulsd' THEN l.value END) AS ulsd_usd_per_gal,
               max(CASE WHEN l.leg = 'brent' THEN l.value END) AS brent_usd_per_bbl,
               max(CASE WHEN l.leg = 'wti' THEN l.value END) AS wti_usd_per_bbl
        FROM markets m CROSS JOIN axis a
        LEFT JOIN wlegs l ON l.market = m.market AND l.week_start = a.week_start
        GROUP BY ALL""",
    "gas": "SELECT obs_date, usd_per_tonne FROM gasoil_rows WHERE usd_per_tonne IS NOT NULL",
    "gas_weekly": f"""
        SELECT date_trunc('week', obs_date)::DATE AS week_start, {_mean('usd_per_tonne')} AS usd_per_tonne,
               count(*) AS n_obs FROM gas GROUP BY ALL""",
    "wpoints": """
        SELECT p.market, k.series_key, p.week_start,
               CASE k.series_key
                 WHEN 'ulsd_brent' THEN p.ulsd_usd_per_gal * 42 - p.brent_usd_per_bbl
                 WHEN 'ulsd_wti' THEN p.ulsd_usd_per_gal * 42 - p.wti_usd_per_bbl
                 WHEN 'gasoil_brent' THEN g.usd_per_tonne / 7.45 - p.brent_usd_per_bbl
                 WHEN 'brent' THEN p.brent_usd_per_bbl
                 WHEN 'wti' THEN p.wti_usd_per_bbl
                 WHEN 'ulsd' THEN p.ulsd_usd_per_gal END AS value
        FROM wpivot p
        JOIN (VALUES ('ulsd_brent'), ('ulsd_wti'), ('gasoil_brent'), ('brent'), ('wti'), ('ulsd')) k(series_key)
          ON k.series_key <> 'gasoil_brent' OR p.market = 'HB000000'
        LEFT JOIN gas_weekly g ON g.week_start = p.week_start""",
    # the daily axis and daily legs
    "day_axis": f"""
        SELECT DISTINCT obs_date FROM (SELECT obs_date FROM spot_legs UNION ALL SELECT obs_date FROM gas)
        WHERE obs_date >= {START_WEEK}""",
    "dlegs": """
        SELECT m.market, d.obs_date,
               max(CASE WHEN s.leg = 'ulsd' THEN s.value END) AS ulsd_usd_per_gal,
               max(CASE WHEN s.leg = 'brent' THEN s.value END) AS brent_usd_per_bbl,
               max(CASE WHEN s.leg = 'wti' THEN s.value END) AS wti_usd_per_bbl,
               max(CASE WHEN m.market = 'HB000000' THEN g.usd_per_tonne END) AS gasoil_usd_per_tonne
        FROM markets m CROSS JOIN day_axis d
        LEFT JOIN spot_legs s ON s.market = m.market AND s.obs_date = d.obs_date
        LEFT JOIN (SELECT obs_date, max(usd_per_tonne) AS usd_per_tonne FROM gas GROUP BY ALL) g
          ON g.obs_date = d.obs_date
        GROUP BY ALL""",
    "dspreads": """
        SELECT l.market, k.series_key, l.obs_date,
               CASE k.series_key
                 WHEN 'ulsd_brent' THEN l.ulsd_usd_per_gal * 42 - l.brent_usd_per_bbl
                 WHEN 'ulsd_wti' THEN l.ulsd_usd_per_gal * 42 - l.wti_usd_per_bbl
                 ELSE l.gasoil_usd_per_tonne / 7.45 - l.brent_usd_per_bbl END AS usd_per_bbl
        FROM dlegs l
        JOIN (VALUES ('ulsd_brent'), ('ulsd_wti'), ('gasoil_brent')) k(series_key)
          ON k.series_key <> 'gasoil_brent' OR l.market = 'HB000000'""",
    "dma": f"""
        SELECT market, series_key || '_ma7' AS series_key, obs_date,
               CASE WHEN n >= {MIN_WEEK_OBS} THEN {_ratio('s', 'n')} END AS usd_per_bbl, n AS n_obs
        FROM (SELECT *, count(usd_per_bbl) OVER w AS n, sum({_scaled('usd_per_bbl')}) OVER w AS s FROM dspreads
              WINDOW w AS (PARTITION BY market, series_key ORDER BY obs_date
                           RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))""",
    # retail
    "eu_weekly": f"""
        SELECT date_trunc('week', obs_date)::DATE AS week_start, cc, fuel, tax, {_mean('eur_per_l')} AS value
        FROM bulletin GROUP BY ALL""",
    "us_weekly": f"""
        SELECT week_start, fuel, {_mean('usd_per_gal')} AS usd_per_gal FROM us_raw GROUP BY ALL""",
    "harmonised": """
        SELECT week_start, cc, fuel, tax, value, 'EUR' AS currency, 'EU' AS region FROM eu_weekly
        UNION ALL
        SELECT week_start, 'US', fuel, 'with', usd_per_gal / 3.785411784, 'USD', 'US' FROM us_weekly""",
    "observed": """
        SELECT cc, fuel, tax, currency, region, count(DISTINCT week_start) AS n_weeks FROM harmonised GROUP BY ALL""",
    "retail": """
        SELECT o.cc, o.fuel, o.tax, a.week_start, coalesce(m.name_en, 'United States') AS label, o.region,
               coalesce(m.is_focus, false) AS focus, o.currency, h.value
        FROM observed o CROSS JOIN axis a
        LEFT JOIN harmonised h ON h.cc = o.cc AND h.fuel = o.fuel AND h.tax = o.tax AND h.week_start = a.week_start
        LEFT JOIN members m ON m.cc = o.cc""",
    # exchange rates
    "rates": f"""
        SELECT currency, CAST(try_strptime(time_period, '%Y-%m-%d') AS DATE) AS rate_date,
               max(CAST({_TRIM.format(c='obs_value')} AS DOUBLE)) AS per_eur, count(*) AS n_rows
        FROM rate_rows
        WHERE {_ISO_DATE.format(c='time_period')}
          AND regexp_full_match({_TRIM.format(c='obs_value')}, {_POSITIVE})
          AND CAST({_TRIM.format(c='obs_value')} AS DOUBLE) > 0
        GROUP BY ALL""",
    "asof_rates": """
        SELECT g.currency, g.week_start, r.per_eur, r.rate_date
        FROM (SELECT DISTINCT c.currency, a.week_start FROM rates c CROSS JOIN axis a) g
        ASOF JOIN rates r ON g.currency = r.currency AND g.week_start >= r.rate_date""",
    # regional
    "regional": f"""
        SELECT p.code, p.fuel, a.week_start, p.label, p.geo, 'USD' AS currency, w.value
        FROM (SELECT fuel, code, min(label) AS label, min(geo) AS geo FROM reg_raw GROUP BY ALL) p
        CROSS JOIN axis a
        LEFT JOIN (SELECT fuel, code, week_start, {_mean('usd_per_gal')} / 3.785411784 AS value
                   FROM reg_raw GROUP BY ALL) w
          ON w.fuel = p.fuel AND w.code = p.code AND w.week_start = a.week_start""",
    "survey_weekly": f"""
        SELECT series, week_start, {_mean('usd_per_gal')} AS mean_usd_per_gal, count(*) AS n_obs
        FROM (SELECT series, week_start, usd_per_gal FROM us_raw
              UNION ALL SELECT series, week_start, usd_per_gal FROM reg_raw) GROUP BY ALL""",
}

# The dependencies of every step, so a statement can name only what it selects from.
_NEEDS: dict[str, tuple[str, ...]] = {
    "obs": ("clean",),
    "markets": ("spot_cat",),
    "spot_legs": ("obs", "spot_cat"),
    "us_raw": ("obs",),
    "reg_raw": ("obs",),
    "col_names": ("sheet_cells",),
    "row_dates": ("sheet_cells",),
    "headed": ("col_names", "row_dates"),
    "member_cells": ("headed",),
    "bulletin": ("member_cells",),
    "axis": ("us_raw", "reg_raw", "bulletin"),
    "wlegs": ("spot_legs",),
    "wpivot": ("markets", "axis", "wlegs"),
    "gas_weekly": ("gas",),
    "wpoints": ("wpivot", "gas_weekly"),
    "day_axis": ("spot_legs", "gas"),
    "dlegs": ("markets", "day_axis", "gas"),
    "dspreads": ("dlegs",),
    "dma": ("dspreads",),
    "eu_weekly": ("bulletin",),
    "us_weekly": ("us_raw",),
    "harmonised": ("eu_weekly", "us_weekly"),
    "observed": ("harmonised",),
    "retail": ("observed", "axis", "harmonised"),
    "asof_rates": ("rates", "axis"),
    "regional": ("reg_raw", "axis"),
    "survey_weekly": ("us_raw", "reg_raw"),
}


def _closure(names) -> list[str]:
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for d in _NEEDS.get(n, ()):
            visit(d)
        order.append(n)

    for n in names:
        visit(n)
    return order


def statement(steps, select: str) -> str:
    """``select`` preceded by the named steps and everything they need."""
    ctes = ",\n".join(f"{n} AS ({STEPS[n]})" for n in _closure(steps))
    body = select.lstrip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:]}"
    return f"WITH {ctes}\n{select}"


ORACLE_SQL: dict[str, str] = {
    "clean_observations": statement(["clean"], "SELECT series, feed, batch_id, landed_at, obs_date, value FROM clean"),
    "ingest_feed_observations": statement(["obs"], "SELECT * FROM obs"),
    "quarantine_feed_rows": f"""
        SELECT series, period, value, units, feed, batch_id, page_no, landed_at, 'bad_period' AS reason
        FROM feed_rows WHERE NOT coalesce({_ISO_DATE.format(c='period')}, false)""",
    "audit_feed_pages": """
        WITH p AS (SELECT feed, batch_id, page_no, count(*) AS n FROM feed_rows GROUP BY ALL)
        SELECT feed, batch_id, count(*) AS pages, sum(n)::BIGINT AS rows, max(page_no) AS last_page,
               arg_max(n, page_no) AS last_page_rows, arg_max(n, page_no) < 5000 AS complete,
               NOT (min(page_no) = 1 AND count(*) = max(page_no)) AS gap
        FROM p GROUP BY ALL""",
    "ingest_spot_legs": statement(["spot_legs"], "SELECT * FROM spot_legs"),
    "ingest_us_retail_raw": statement(["us_raw"], "SELECT * FROM us_raw"),
    "ingest_regional_raw": statement(["reg_raw"], "SELECT * FROM reg_raw"),
    "ingest_price_bulletin": statement(["bulletin"], "SELECT * FROM bulletin"),
    "ingest_exchange_rates": statement(["rates"], "SELECT * FROM rates"),
    "ingest_manual_gasoil": statement(["gas"], "SELECT * FROM gas"),
    "week_calendar": statement(["axis"], "SELECT * FROM axis"),
    "weekly_mean": statement(["survey_weekly"], "SELECT * FROM survey_weekly"),
    "covered_weekly_mean": statement(["wlegs"], "SELECT * FROM wlegs"),
    "pivot_weekly_legs": statement(["wpivot"], "SELECT * FROM wpivot"),
    "gasoil_weekly": statement(["gas_weekly"], "SELECT * FROM gas_weekly"),
    "weekly_margins": statement(
        ["wpoints"], f"SELECT market, series_key, week_start, {_round('value', 2)} AS value FROM wpoints"
    ),
    "round_for_export": statement(
        ["wpoints"],
        f"""SELECT market, series_key, week_start, {_round('value', 2)} AS rounded FROM wpoints
            WHERE series_key IN ('ulsd_brent', 'ulsd_wti')
               OR (series_key = 'gasoil_brent' AND week_start IN (SELECT week_start FROM gas_weekly))""",
    ),
    "observation_axis": statement(["day_axis"], "SELECT * FROM day_axis"),
    "daily_legs": statement(["dlegs"], "SELECT * FROM dlegs"),
    "trailing_mean_7d": statement(["dma"], "SELECT * FROM dma"),
    "range_aggregate_7d": statement(
        ["dspreads"],
        f"""SELECT market, series_key, obs_date, {_ratio('s', 'n')} AS mean_usd_per_bbl, n AS n_obs
           FROM (SELECT *, count(usd_per_bbl) OVER w AS n, sum({_scaled('usd_per_bbl')}) OVER w AS s FROM dspreads
                 WINDOW w AS (PARTITION BY market, series_key ORDER BY obs_date
                              RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))""",
    ),
    "daily_margins": statement(
        ["dspreads", "dma", "dlegs"],
        f"""SELECT market, series_key, obs_date, {_round('v', 2)} AS value FROM (
              SELECT market, series_key, obs_date, usd_per_bbl AS v FROM dspreads
              UNION ALL SELECT market, series_key, obs_date, usd_per_bbl FROM dma
              UNION ALL SELECT market, 'brent', obs_date, brent_usd_per_bbl FROM dlegs
              UNION ALL SELECT market, 'wti', obs_date, wti_usd_per_bbl FROM dlegs
              UNION ALL SELECT market, 'ulsd', obs_date, ulsd_usd_per_gal FROM dlegs)""",
    ),
    "harmonise_retail": statement(["harmonised"], "SELECT * FROM harmonised"),
    "observed_series": statement(["observed"], "SELECT * FROM observed"),
    "retail_prices": statement(
        ["retail"],
        f"""SELECT cc, fuel, tax, week_start, label, region, focus, currency, {_round('value', 4)} AS value
            FROM retail""",
    ),
    "asof_weekly_rates": statement(["asof_rates"], "SELECT * FROM asof_rates"),
    "exchange_rates_weekly": statement(
        ["asof_rates"],
        f"""SELECT week_start, currency, {_round('per_eur', 4)} AS per_eur, rate_date FROM asof_rates
            WHERE currency IN ('USD', 'SEK')""",
    ),
    "convert_currency": statement(
        ["retail", "asof_rates"],
        """SELECT r.cc, r.fuel, r.tax, r.week_start, t.target,
                  CASE WHEN r.currency = t.target THEN r.value
                       ELSE r.value / (CASE WHEN r.currency = 'EUR' THEN 1.0 ELSE s.per_eur END)
                                    * (CASE WHEN t.target = 'EUR' THEN 1.0 ELSE d.per_eur END) END AS value
           FROM retail r CROSS JOIN (VALUES ('EUR'), ('USD'), ('SEK')) t(target)
           LEFT JOIN asof_rates s ON s.currency = r.currency AND s.week_start = r.week_start
           LEFT JOIN asof_rates d ON d.currency = t.target AND d.week_start = r.week_start""",
    ),
    "regional_prices": statement(
        ["regional"],
        f"SELECT code, fuel, week_start, label, geo, currency, {_round('value', 4)} AS value FROM regional",
    ),
    "align_to_week_axis": statement(
        ["survey_weekly", "axis"],
        """SELECT s.series, a.week_start, w.mean_usd_per_gal AS value
           FROM (SELECT DISTINCT series FROM survey_weekly) s CROSS JOIN axis a
           LEFT JOIN survey_weekly w ON w.series = s.series AND w.week_start = a.week_start""",
    ),
    "enrich_regions": statement(
        ["survey_weekly"],
        """SELECT w.series, c.code, c.label, c.geo, c.leg AS fuel, w.week_start, w.mean_usd_per_gal
           FROM survey_weekly w JOIN series_catalog c ON c.series = w.series WHERE c.geo IN ('state', 'padd')""",
    ),
    "crude_vs_pump": statement(
        ["wpivot", "us_weekly"],
        """SELECT p.week_start, p.brent_usd_per_bbl, p.wti_usd_per_bbl, d.usd_per_gal AS diesel_usd_per_gal,
                  g.usd_per_gal AS gasoline_usd_per_gal
           FROM wpivot p
           LEFT JOIN us_weekly d ON d.week_start = p.week_start AND d.fuel = 'diesel'
           LEFT JOIN us_weekly g ON g.week_start = p.week_start AND g.fuel = 'gasoline'
           WHERE p.market = 'HB000000'""",
    ),
    "regions_vs_national": statement(
        ["regional", "us_weekly"],
        """SELECT r.code, r.fuel, r.week_start, r.value, u.usd_per_gal / 3.785411784 AS national,
                  r.value - u.usd_per_gal / 3.785411784 AS gap
           FROM regional r LEFT JOIN us_weekly u ON u.week_start = r.week_start AND u.fuel = r.fuel""",
    ),
    "coverage_span": statement(
        ["retail"],
        """SELECT fuel, tax, min(CASE WHEN value IS NOT NULL THEN week_start END) AS first_week,
                  max(CASE WHEN value IS NOT NULL THEN week_start END) AS last_week,
                  count(value) > 0 AS has_data
           FROM (SELECT fuel, tax, week_start, round(value, 4) AS value FROM retail) GROUP BY ALL""",
    ),
    "latest_value": statement(
        ["retail"],
        f"""SELECT cc, fuel, tax, max(week_start) AS week_start,
                   arg_max({_round('value', 4)}, week_start) AS value
            FROM retail WHERE value IS NOT NULL GROUP BY ALL""",
    ),
    "observation_lag": statement(
        ["wpoints"],
        f"""SELECT market, max(CASE WHEN v IS NOT NULL THEN week_start END) AS last_week,
                   CAST(datediff('day', max(CASE WHEN v IS NOT NULL THEN week_start END), {BUILT_ON}) AS INTEGER)
                     AS lag_days
            FROM (SELECT market, week_start, {_round('value', 2)} AS v FROM wpoints
                  WHERE series_key IN ('ulsd_brent', 'ulsd_wti', 'gasoil_brent'))
            GROUP BY ALL""",
    ),
    "classify_threshold": statement(
        ["wpoints"],
        """SELECT market, series_key, week_start, v - 25 AS diff,
                  CASE WHEN v IS NULL THEN 'none'
                       WHEN round(CAST(CAST(abs(v - 25) AS VARCHAR) AS DECIMAL(38,20)), 2) = 0 THEN 'at'
                       WHEN v - 25 > 0 THEN 'above' ELSE 'below' END AS side
           FROM (SELECT market, series_key, week_start,
                        CAST(round(CAST(CAST(value AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS v
                 FROM wpoints WHERE series_key IN ('ulsd_brent', 'ulsd_wti', 'gasoil_brent'))""",
    ),
    "order_series": statement(
        ["observed"],
        "SELECT cc, fuel, tax, CAST(row_number() OVER (ORDER BY cc, fuel, tax) AS INTEGER) AS ord FROM observed",
    ),
    "axis_steps": statement(
        ["axis"],
        """SELECT week_start, lag(week_start) OVER (ORDER BY week_start) AS prev_week,
                  CAST(datediff('day', lag(week_start) OVER (ORDER BY week_start), week_start) AS INTEGER)
                    AS step_days
           FROM axis""",
    ),
    "last_axis_points": statement(
        ["day_axis"],
        """SELECT obs_date, CAST(rank_from_end AS INTEGER) AS rank_from_end FROM (
             SELECT obs_date, row_number() OVER (ORDER BY obs_date DESC) AS rank_from_end FROM day_axis)
           WHERE rank_from_end <= 120""",
    ),
    "convert_unit": statement(
        ["spot_legs"],
        """SELECT series, obs_date,
                  CASE WHEN leg = 'ulsd' THEN value * 42 ELSE value END AS value_per_bbl,
                  CASE WHEN leg = 'ulsd' THEN value / 3.785411784 ELSE value / 158.987294928 END AS value_per_l
           FROM spot_legs""",
    ),
    "parse_price_label": statement(
        ["col_names"],
        """SELECT name, regexp_full_match(name, '[A-Z]{2}_price_(with|wo)_tax_(euro95|diesel)') AS matched,
                  CASE WHEN matched THEN substr(name, 1, 2) END AS cc,
                  CASE WHEN matched THEN CASE WHEN name LIKE '%euro95' THEN 'gasoline' ELSE 'diesel' END END AS fuel,
                  CASE WHEN matched THEN CASE WHEN name LIKE '%_with_%' THEN 'with' ELSE 'wo' END END AS label_tax
           FROM (SELECT DISTINCT name FROM col_names)""",
    ),
    "excel_serial_to_date": statement(["row_dates"], "SELECT * FROM row_dates"),
    "attach_bulletin_headers": statement(
        ["headed"], "SELECT file, sheet, row_no, col, name, obs_date, text FROM headed"
    ),
    "keep_members": statement(["member_cells"], "SELECT file, sheet, row_no, col, cc FROM member_cells"),
    "geography_level": statement(
        ["reg_raw"],
        """SELECT leg AS fuel, CASE WHEN bool_and(geo = 'state') THEN 'state' ELSE 'padd' END AS level,
                  count(*) AS n_series
           FROM series_catalog
           WHERE geo IN ('state', 'padd') AND series IN (SELECT series FROM reg_raw)
           GROUP BY ALL""",
    ),
    "guard_synthetic_publish": """
        SELECT run_id, built_on, NOT coalesce(strict, true) AS synthetic,
               coalesce(min_week_obs >= 1, false) AS valid,
               coalesce(min_week_obs >= 1, false) AND coalesce(strict, true) AS publishable,
               CASE WHEN NOT coalesce(min_week_obs >= 1, false) THEN 'invalid'
                    WHEN NOT coalesce(strict, true) THEN 'synthetic' ELSE 'ok' END AS reason
        FROM build_runs""",
    "check_build_meta": """
        SELECT 'V1d' AS "check", run_id, 'min_week_obs' AS missing FROM build_runs WHERE min_week_obs IS NULL""",
    "check_spot_unique": statement(
        ["clean"],
        """SELECT 'V2a' AS "check", series, obs_date, count(*) AS n FROM clean WHERE feed = 'spot'
           GROUP BY ALL HAVING count(*) > 1""",
    ),
    "check_fx_grid_complete": statement(
        ["asof_rates"],
        """SELECT 'V6' AS "check", a.week_start, c.currency
           FROM axis a CROSS JOIN (VALUES ('USD'), ('SEK')) c(currency)
           WHERE NOT EXISTS (SELECT 1 FROM asof_rates r WHERE r.week_start = a.week_start AND r.currency = c.currency
                                                   AND r.per_eur IS NOT NULL)""",
    ),
    "revision_log": statement(
        ["clean"],
        """SELECT series, obs_date, old_value, new_value, old_batch_id, new_batch_id, new_value - old_value AS change
           FROM (SELECT series, obs_date, value AS new_value, batch_id AS new_batch_id,
                        lag(value) OVER w AS old_value, lag(batch_id) OVER w AS old_batch_id
                 FROM (SELECT DISTINCT series, obs_date, landed_at, batch_id, value FROM clean)
                 WINDOW w AS (PARTITION BY series, obs_date ORDER BY landed_at, batch_id, value))
           WHERE old_value IS NOT NULL AND old_value <> new_value""",
    ),
}
ORACLE_SQL.update({
    "stream_feed_observations": ORACLE_SQL["ingest_feed_observations"],
    "upsert_observations": ORACLE_SQL["ingest_feed_observations"],
})

# Spreads as staged: crude spreads on every axis week, the gasoil spread only
# on weeks with gasoil rows.
STEPS["wspreads"] = """
    SELECT market, series_key, week_start, value AS usd_per_bbl FROM wpoints
    WHERE series_key IN ('ulsd_brent', 'ulsd_wti')
       OR (series_key = 'gasoil_brent' AND week_start IN (SELECT week_start FROM gas_weekly))"""
_NEEDS["wspreads"] = ("wpoints", "gas_weekly")
STEPS["latest"] = f"""
    SELECT cc, fuel, tax, currency, max(week_start) AS week_start, arg_max({_round('value', 4)}, week_start) AS value
    FROM retail WHERE value IS NOT NULL GROUP BY ALL"""
_NEEDS["latest"] = ("retail",)

ORACLE_SQL.update({
    "select_series_fallback": statement(
        ["wpoints"],
        """SELECT market,
                  CASE WHEN bool_or(series_key = 'gasoil_brent') THEN 'gasoil_brent'
                       WHEN bool_or(series_key = 'ulsd_brent') THEN 'ulsd_brent'
                       WHEN bool_or(series_key = 'ulsd_wti') THEN 'ulsd_wti' END AS chosen,
                  NOT bool_or(series_key = 'gasoil_brent') AS fell_back
           FROM wpoints GROUP BY market""",
    ),
    "omitted_members": statement(
        ["observed"],
        """SELECT s.fuel, s.tax, c.cc, coalesce(m.name_en, 'United States') AS label
           FROM (SELECT DISTINCT cc FROM observed) c
           CROSS JOIN (SELECT * FROM (VALUES ('gasoline'), ('diesel')) f(fuel),
                                     (VALUES ('with'), ('wo')) t(tax)) s
           LEFT JOIN members m ON m.cc = c.cc
           WHERE NOT EXISTS (SELECT 1 FROM observed o WHERE o.cc = c.cc AND o.fuel = s.fuel AND o.tax = s.tax)""",
    ),
    "latest_value": statement(["latest"], "SELECT cc, fuel, tax, week_start, value FROM latest"),
    "retail_extremes": statement(
        ["latest", "asof_rates"],
        """WITH eur AS (
             SELECT l.fuel, l.tax, l.cc,
                    CASE WHEN l.currency = 'EUR' THEN l.value ELSE l.value / r.per_eur END AS value_eur
             FROM latest l LEFT JOIN asof_rates r ON r.currency = l.currency AND r.week_start = l.week_start),
           ranked AS (
             SELECT *, row_number() OVER (PARTITION BY fuel, tax ORDER BY value_eur DESC, cc) AS rnk,
                       count(*) OVER (PARTITION BY fuel, tax) AS n
             FROM eur WHERE value_eur IS NOT NULL)
           SELECT fuel, tax, cc, value_eur, CAST(rnk AS INTEGER) AS rnk,
                  CASE WHEN rnk <= 2 THEN 'top' WHEN rnk > n - 2 THEN 'bottom'
                       WHEN cc = 'SE' THEN 'focus' ELSE 'us' END AS reason
           FROM ranked WHERE rnk <= 2 OR rnk > n - 2 OR cc IN ('SE', 'US')""",
    ),
    "check_survey_unique": statement(
        ["bulletin", "us_raw"],
        """SELECT 'V2b' AS "check",
                  file || '|' || strftime(date_trunc('week', obs_date), '%Y-%m-%d') || '|' || cc || '|' || fuel || '|' || tax
                    AS key_text,
                  count(*) AS n
           FROM bulletin GROUP BY file, date_trunc('week', obs_date), cc, fuel, tax HAVING count(*) > 1
           UNION ALL
           SELECT 'V2c', strftime(week_start, '%Y-%m-%d') || '|' || fuel, count(*)
           FROM us_raw GROUP BY week_start, fuel HAVING count(*) > 1""",
    ),
    "check_members_present": statement(
        ["bulletin"],
        """WITH w AS (SELECT max(date_trunc('week', obs_date))::DATE AS wk FROM bulletin
                     WHERE fuel = 'diesel' AND tax = 'with')
           SELECT 'V3' AS "check", w.wk AS week_start, m.cc FROM members m, w
           WHERE w.wk IS NOT NULL AND NOT EXISTS (
             SELECT 1 FROM bulletin b WHERE b.cc = m.cc AND b.fuel = 'diesel' AND b.tax = 'with'
                                        AND date_trunc('week', b.obs_date) = w.wk)
           UNION ALL
           SELECT 'V3', NULL, NULL FROM w WHERE w.wk IS NULL""",
    ),
    "check_value_ranges": statement(
        ["retail", "wspreads"],
        """SELECT 'V4' AS "check", r.cc AS key_text, r.week_start, r.value
           FROM retail r JOIN members m ON m.cc = r.cc AND m.is_focus
           WHERE r.fuel = 'diesel' AND r.tax = 'with' AND r.value IS NOT NULL AND (r.value < 1.0 OR r.value > 3.0)
           UNION ALL
           SELECT 'V5', series_key, week_start, usd_per_bbl FROM wspreads
           WHERE market = 'HB000000' AND series_key IN ('ulsd_brent', 'ulsd_wti')
             AND usd_per_bbl IS NOT NULL AND (usd_per_bbl < -20 OR usd_per_bbl > 120)""",
    ),
    "check_freshness": statement(
        ["axis", "wspreads", "bulletin", "dspreads"],
        f"""WITH e AS (SELECT max(week_start) AS e FROM axis),
                s AS (SELECT max(week_start) AS d FROM wspreads
                      WHERE market = 'HB000000' AND usd_per_bbl IS NOT NULL),
                b AS (SELECT max(date_trunc('week', obs_date))::DATE AS d FROM bulletin),
                y AS (SELECT max(obs_date) AS d FROM dspreads WHERE market = 'HB000000' AND usd_per_bbl IS NOT NULL)
            SELECT "check", last_date, lag_days FROM (
              SELECT 'V7' AS "check", s.d AS last_date, CAST(datediff('day', s.d, e.e) AS INTEGER) AS lag_days
              FROM e, s WHERE s.d IS NULL OR datediff('day', s.d, e.e) > 21
              UNION ALL
              SELECT 'V7b', b.d, CAST(datediff('day', b.d, e.e) AS INTEGER) FROM e, b
              WHERE b.d IS NULL OR datediff('day', b.d, e.e) > 14
              UNION ALL
              SELECT 'V16', y.d, CAST(datediff('day', y.d, {BUILT_ON}) AS INTEGER) FROM y
              WHERE y.d IS NULL OR datediff('day', y.d, {BUILT_ON}) > 20)""",
    ),
    "check_leg_coverage": statement(
        ["wpivot", "spot_legs"],
        """WITH legs AS (
             SELECT market, 'ulsd' AS leg, week_start FROM wpivot WHERE ulsd_usd_per_gal IS NOT NULL
             UNION ALL SELECT market, 'brent', week_start FROM wpivot WHERE brent_usd_per_bbl IS NOT NULL
             UNION ALL SELECT market, 'wti', week_start FROM wpivot WHERE wti_usd_per_bbl IS NOT NULL)
           SELECT 'V13' AS "check", l.market, l.leg, l.week_start, count(s.value) AS n_obs
           FROM legs l LEFT JOIN spot_legs s ON s.market = l.market AND s.leg = l.leg
                AND s.obs_date BETWEEN l.week_start AND l.week_start + 6
           GROUP BY ALL HAVING count(s.value) < 3""",
    ),
    "check_day_axis_unique": statement(
        ["day_axis"],
        """SELECT 'V15' AS "check", obs_date, count(*) AS n FROM day_axis GROUP BY obs_date HAVING count(*) > 1""",
    ),
    "check_region_members": statement(
        ["reg_raw"],
        """SELECT 'dup' AS kind, series, week_start, count(*) AS n FROM reg_raw
           GROUP BY series, week_start HAVING count(*) > 1
           UNION ALL
           SELECT 'absent', c.series, w.wk, 0 FROM series_catalog c,
                  (SELECT max(week_start) AS wk FROM reg_raw) w
           WHERE c.geo IN ('state', 'padd') AND w.wk IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM reg_raw r WHERE r.series = c.series AND r.week_start = w.wk)""",
    ),
    "summarise_violations": statement(
        ["clean"],
        """WITH v AS (SELECT series, obs_date FROM clean WHERE feed = 'spot' GROUP BY ALL HAVING count(*) > 1),
                k AS (SELECT series || '@' || strftime(obs_date, '%Y-%m-%d') AS key,
                             row_number() OVER (ORDER BY series, obs_date) AS rn FROM v)
           SELECT 'V2a' AS "check", count(*) AS n_violations,
                  string_agg(CASE WHEN rn <= 5 THEN key END, ', ' ORDER BY rn) AS first_keys
           FROM k HAVING count(*) > 0""",
    ),
    "record_build_meta": """
        SELECT run_id, built_on, coalesce(strict, true) AS strict, min_week_obs,
               strftime(built_on, '%Y-%m-%d') AS generated
        FROM build_runs WHERE min_week_obs IS NOT NULL""",
    "pack_series": statement(
        ["wpoints"],
        f"""SELECT market, series_key, v AS "values", CAST(len(v) AS INTEGER) AS n FROM (
              SELECT market, series_key,
                     CASE WHEN count(value) = 0 THEN []::DOUBLE[]
                          ELSE list({_round('value', 2)} ORDER BY week_start) END AS v
              FROM wpoints GROUP BY market, series_key)""",
    ),
    "pack_rates": statement(
        ["asof_rates"],
        f"""SELECT c.currency, r.rates FROM (VALUES ('USD'), ('SEK')) c(currency)
            LEFT JOIN (SELECT currency, list({_round('per_eur', 4)} ORDER BY week_start) AS rates
                       FROM asof_rates GROUP BY currency) r ON r.currency = c.currency""",
    ),
    "unpack_series": statement(
        ["wpoints", "axis"],
        f"""SELECT market, series_key, CAST(row_number() OVER (PARTITION BY market, series_key ORDER BY week_start) - 1
                                            AS INTEGER) AS position,
                   week_start, {_round('value', 2)} AS value
            FROM wpoints
            WHERE (market, series_key) IN (SELECT market, series_key FROM wpoints GROUP BY ALL
                                           HAVING count(value) > 0)""",
    ),
})
