"""DuckDB SQL that states what the studies return, over the same landed tables.

Written apart from the Spark jobs, from the shared steps of
:mod:`priceseries.plans.oracles`; the tests compare both.
"""

from __future__ import annotations

from priceseries.plans.oracles import BUILT_ON, MIN_WEEK_OBS, ORACLE_SQL, statement

PUMP_RESPONSE = statement(
    ["wlegs", "survey_weekly"],
    """WITH crude AS (SELECT week_start, value FROM wlegs WHERE market = 'HB000000' AND leg = 'brent' AND value IS NOT NULL),
       moves AS (SELECT a.week_start, a.value - b.value AS change FROM crude a JOIN crude b ON b.week_start = a.week_start - 7),
       means AS (
         SELECT p.series, CASE WHEN m.change > 0 THEN 'up' ELSE 'down' END AS direction, CAST(l.lag AS INTEGER) AS lag,
                count(*) AS n_weeks, avg(m.change) AS crude_change, avg(q.mean_usd_per_gal - p.mean_usd_per_gal) AS change
         FROM moves m CROSS JOIN range(13) l(lag)
         JOIN survey_weekly p ON p.week_start = m.week_start - 7
         JOIN survey_weekly q ON q.series = p.series AND q.week_start = m.week_start + 7 * CAST(l.lag AS INTEGER)
         WHERE abs(m.change) > 1e-9 GROUP BY ALL)
       SELECT series, direction, lag, n_weeks, crude_change, CASE WHEN abs(change) <= 1e-9 THEN 0 ELSE change END AS pump_change,
              CASE WHEN abs(change) <= 1e-9 THEN 0 ELSE change END * 42 / crude_change AS pass_through
       FROM means""",
)

MARGIN_STRETCHES = f"""
    WITH weeks AS ({ORACLE_SQL["classify_threshold"]}),
    marked AS (
      SELECT *, lag(week_start) OVER w IS DISTINCT FROM week_start - 7 OR lag(side) OVER w IS DISTINCT FROM side AS starts
      FROM weeks WINDOW w AS (PARTITION BY market, series_key ORDER BY week_start)),
    numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY market, series_key ORDER BY week_start) AS stretch FROM marked)
    SELECT market, series_key, min(week_start) AS first_week, max(week_start) AS last_week, side, count(*) AS n_weeks,
           avg(diff) AS mean_diff, arg_max(diff, abs(diff)) AS peak_diff,
           NOT EXISTS (SELECT 1 FROM weeks later WHERE later.market = n.market AND later.series_key = n.series_key
                       AND later.side <> 'none' AND later.week_start > max(n.week_start)) AS ongoing
    FROM numbered n WHERE side <> 'none' GROUP BY market, series_key, stretch, side"""

COUNTRY_COMPARISON = statement(
    ["harmonised", "asof_rates", "axis"],
    """WITH priced AS (
         SELECT h.fuel, h.week_start, h.cc, h.tax, CASE WHEN h.currency = 'EUR' THEN h.value ELSE h.value / r.per_eur END AS eur
         FROM harmonised h JOIN axis a ON a.week_start = h.week_start
         LEFT JOIN asof_rates r ON r.week_start = h.week_start AND r.currency = 'USD'),
       both_taxes AS (
         SELECT w.fuel, w.week_start, w.cc, w.eur AS price_eur, w.eur - o.eur AS tax_eur
         FROM priced w LEFT JOIN priced o ON o.fuel = w.fuel AND o.week_start = w.week_start AND o.cc = w.cc AND o.tax = 'wo'
         WHERE w.tax = 'with' AND w.eur IS NOT NULL)
       SELECT b.fuel, b.week_start, b.cc, b.price_eur, b.tax_eur,
              CASE WHEN b.cc <> 'US' THEN CAST(1 + (SELECT count(*) FROM both_taxes d WHERE d.fuel = b.fuel AND d.week_start = b.week_start
                AND d.cc <> 'US' AND d.price_eur - b.price_eur > 1e-9) AS INTEGER) END AS rnk,
              CASE WHEN abs(b.price_eur - f.price_eur) <= 1e-9 THEN 0 ELSE b.price_eur - f.price_eur END AS gap_eur,
              CASE WHEN abs(b.tax_eur - f.tax_eur) <= 1e-9 THEN 0 ELSE b.tax_eur - f.tax_eur END AS gap_tax_eur
       FROM both_taxes b LEFT JOIN both_taxes f ON f.fuel = b.fuel AND f.week_start = b.week_start
         AND f.cc = (SELECT min(cc) FROM members WHERE is_focus)""",
)

REGIONAL_SPREAD = statement(
    ["regional", "us_weekly"],
    """WITH ends AS (SELECT fuel, week_start, count(value) AS n_areas, max(value) AS high, min(value) AS low
                     FROM regional GROUP BY ALL HAVING count(value) > 0)
       SELECT e.fuel, e.week_start, e.n_areas,
              (SELECT min(code) FROM regional r WHERE r.fuel = e.fuel AND r.week_start = e.week_start AND e.high - r.value <= 1e-9) AS dearest,
              e.high,
              (SELECT min(code) FROM regional r WHERE r.fuel = e.fuel AND r.week_start = e.week_start AND r.value - e.low <= 1e-9) AS cheapest,
              e.low, CASE WHEN e.high - e.low <= 1e-9 THEN 0 ELSE e.high - e.low END AS spread, u.usd_per_gal / 3.785411784 AS national
       FROM ends e LEFT JOIN us_weekly u ON u.fuel = e.fuel AND u.week_start = e.week_start""",
)

COVERAGE_ERROR = statement(
    ["spot_legs"],
    """WITH days AS (
         SELECT market, obs_date, max(value) FILTER (leg = 'ulsd') * 42 AS ulsd, max(value) FILTER (leg = 'brent') AS brent,
                max(value) FILTER (leg = 'wti') AS wti
         FROM spot_legs WHERE isodow(obs_date) <= 5 GROUP BY ALL),
       margins AS (SELECT market, 'ulsd_brent' AS series_key, obs_date, ulsd - brent AS v FROM days
                   UNION ALL SELECT market, 'ulsd_wti', obs_date, ulsd - wti FROM days),
       weeks AS (SELECT market, series_key, list(v ORDER BY obs_date) AS v FROM margins WHERE v IS NOT NULL
                 GROUP BY market, series_key, date_trunc('week', obs_date) HAVING count(*) = 5),
       errors AS (SELECT market, series_key, CAST(n AS INTEGER) AS n_days, abs(list_avg(v[1:n]) - list_avg(v)) AS e FROM weeks, range(1, 5) t(n))
       SELECT market, series_key, n_days, count(*) AS n_weeks, avg(CASE WHEN e <= 1e-9 THEN 0 ELSE e END) AS mean_abs_error,
              max(CASE WHEN e <= 1e-9 THEN 0 ELSE e END) AS max_abs_error
       FROM errors GROUP BY ALL""",
)

CATALOG_RECONCILIATION = statement(
    ["obs"],
    f"""SELECT coalesce(c.series, o.series) AS series, c.code,
               CASE WHEN c.series IS NULL THEN 'undeclared' WHEN o.series IS NULL THEN 'no_data'
                    WHEN {BUILT_ON} - o.last_date > 20 THEN 'stopped' ELSE 'current' END AS status,
               coalesce(o.n, 0) AS n_obs, o.last_date
        FROM series_catalog c
        FULL JOIN (SELECT series, count(*) AS n, max(obs_date) AS last_date FROM obs GROUP BY ALL) o ON o.series = c.series""",
)

BULLETIN_AUDIT = statement(
    ["bulletin"],
    """SELECT f.file,
              EXISTS (SELECT 1 FROM workbook_cells w WHERE w.file = f.file AND w.row_no = 1
                      AND w.sheet IN ('Prices with taxes', 'Prices wo taxes')) AS accepted,
              count(b.file) AS n_prices, count(DISTINCT b.obs_date) AS n_dates, min(b.obs_date) AS first_date, max(b.obs_date) AS last_date,
              (SELECT coalesce(list(m.cc ORDER BY m.cc), []) FROM members m
               WHERE m.cc NOT IN (SELECT x.cc FROM bulletin x WHERE x.file = f.file)) AS missing_members
       FROM (SELECT DISTINCT file FROM workbook_cells) f LEFT JOIN bulletin b ON b.file = f.file GROUP BY f.file""",
)

# Margins of every (market, week, key) group of rows (leg, series, obs_date, order, value):
# the last row of each observation counts.
_MARGINS = f"""
    current AS (SELECT market, week_start, k, leg, series, obs_date, arg_max(value, place) AS value FROM chosen GROUP BY ALL),
    legs AS (SELECT market, week_start, k, leg, CASE WHEN count(*) >= {MIN_WEEK_OBS} THEN avg(value) END AS value FROM current GROUP BY ALL),
    wide AS (SELECT market, week_start, k, max(value) FILTER (leg = 'ulsd') * 42 AS ulsd, max(value) FILTER (leg = 'brent') AS brent,
                    max(value) FILTER (leg = 'wti') AS wti FROM legs GROUP BY ALL),
    margins AS (SELECT market, 'ulsd_brent' AS series_key, week_start, k, ulsd - brent AS value FROM wide
                UNION ALL SELECT market, 'ulsd_wti', week_start, k, ulsd - wti FROM wide)"""
_SPOT_ROWS = """
    spot AS (SELECT s.market, s.leg, c.series, c.obs_date, date_trunc('week', c.obs_date)::DATE AS week_start, c.batch_id, c.landed_at, c.value,
                    row(c.landed_at, c.batch_id, c.value) AS place
             FROM clean c JOIN spot_cat s ON s.series = c.series WHERE c.feed = 'spot')"""

MARGIN_SETTLING = statement(
    ["clean", "spot_cat"],
    f"""WITH {_SPOT_ROWS},
        chosen AS (SELECT s.*, t.landed_at AS k FROM (SELECT DISTINCT market, week_start, landed_at FROM spot) t
                   JOIN spot s ON s.market = t.market AND s.week_start = t.week_start AND s.landed_at <= t.landed_at),
        {_MARGINS},
        steps AS (SELECT *, abs(value - lag(value) OVER (PARTITION BY market, series_key, week_start ORDER BY k)) > 1e-9 AS moved
                  FROM margins WHERE value IS NOT NULL)
        SELECT market, series_key, week_start, min(k) AS first_at, arg_min(value, k) AS first_value,
               CAST(min(k)::DATE - week_start AS INTEGER) AS days_to_known, arg_max(value, k) AS final_value,
               count(*) FILTER (moved) AS n_changes, coalesce(max(k) FILTER (moved), min(k)) AS settled_at
        FROM steps GROUP BY market, series_key, week_start""",
)

WITHDRAWN_LANDINGS = statement(
    ["clean", "spot_cat"],
    f"""WITH {_SPOT_ROWS},
        chosen AS (SELECT s.*, t.batch_id AS k
                   FROM (SELECT DISTINCT market, week_start, batch_id FROM spot UNION ALL SELECT DISTINCT market, week_start, -1 FROM spot) t
                   JOIN spot s ON s.market = t.market AND s.week_start = t.week_start AND s.batch_id <> t.batch_id),
        {_MARGINS}
        SELECT b.batch_id, o.market, o.series_key, o.week_start, o.value AS old_value, n.value AS new_value
        FROM margins o JOIN (SELECT DISTINCT market, week_start, batch_id FROM spot) b ON b.market = o.market AND b.week_start = o.week_start
        LEFT JOIN margins n ON n.market = o.market AND n.series_key = o.series_key AND n.week_start = o.week_start AND n.k = b.batch_id
        WHERE o.k = -1 AND o.value IS NOT NULL AND (n.value IS NULL OR abs(n.value - o.value) > 1e-9)""",
)
