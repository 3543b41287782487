"""DuckDB reference SQL for the queries in :mod:`panelbook.queries.analysis` that have exact results."""

from panelbook.queries.inputs_sql import (
    CLEAN_CTES,
    FINITE_CTE,
    GDP,
    GDP_PER_CAP,
    KEY,
    POP,
    PRESENT_CTE,
    UEM,
    nan_to_null,
    percent_change,
)

_SERIES_WINDOW = "(PARTITION BY country_code, indicator_code ORDER BY year)"


def _lagged_join(table: str, lag_years: int, columns: str) -> str:
    return f"""
    (SELECT country_code, indicator_code, year + {lag_years} AS year, {columns} FROM {table})
    USING ({KEY})"""


SERIES_CHANGES = f"""
WITH {PRESENT_CTE}
SELECT {KEY}, value, lag(year) OVER {_SERIES_WINDOW} AS prev_year, lag(value) OVER {_SERIES_WINDOW} AS prev_value,
       {nan_to_null("value - prev_value")} AS delta,
       {percent_change("prev_value", "value")} AS delta_pct,
       {percent_change("base", "value")} AS change_5y_pct
FROM present LEFT JOIN {_lagged_join("present", 5, "value AS base")}
"""

SERIES_COVERAGE = f"""
WITH {CLEAN_CTES}
SELECT country_code, indicator_code, min(year) AS first_year, max(year) AS last_year,
       arg_max(value, year) AS latest_value,
       (SELECT max(year) FROM clean) - max(year) AS years_behind, count(*) AS observed_years,
       count(*) FILTER (skipped > 0) AS gaps, coalesce(max(skipped), 0) AS longest_gap
FROM (SELECT *, year - lag(year) OVER {_SERIES_WINDOW} - 1 AS skipped FROM clean)
GROUP BY country_code, indicator_code
"""

SERIES_GAP_FILL = f"""
WITH {FINITE_CTE},
    calendar AS (
        SELECT country_code, indicator_code, unnest(generate_series(min(year), max(year))) AS year
        FROM finite GROUP BY country_code, indicator_code)
SELECT c.*,
       CASE WHEN a.year = z.year THEN a.value
            ELSE a.value + (z.value - a.value) * (c.year - a.year) / (z.year - a.year) END AS value,
       a.year < z.year AS is_filled
FROM calendar c
ASOF JOIN finite a ON a.country_code = c.country_code AND a.indicator_code = c.indicator_code
                  AND c.year >= a.year
ASOF JOIN finite z ON z.country_code = c.country_code AND z.indicator_code = c.indicator_code
                  AND c.year <= z.year
"""

YEARLY_RANKINGS = f"""
WITH {PRESENT_CTE},
    ranks AS (
        SELECT {KEY}, value,
               rank() OVER (PARTITION BY indicator_code, year ORDER BY value DESC) AS overall_rank,
               count(*) OVER (PARTITION BY indicator_code, year) AS ranked,
               CASE WHEN region <> '' THEN rank() OVER (
                   PARTITION BY indicator_code, year, region ORDER BY value DESC) END AS region_rank
        FROM present)
SELECT ranks.*, earlier_rank - overall_rank AS places_gained
FROM ranks LEFT JOIN {_lagged_join("ranks", 1, "overall_rank AS earlier_rank")}
"""

CHANGE_OUTLIERS = f"""
WITH {FINITE_CTE},
    changes AS (
        SELECT {KEY}, {percent_change("previous", "value")} AS delta_pct
        FROM finite JOIN {_lagged_join("finite", 1, "value AS previous")} WHERE previous > 0),
    centred AS (
        SELECT *, median(delta_pct) OVER section AS median_pct FROM changes
        WINDOW section AS (PARTITION BY indicator_code, year) QUALIFY count(*) OVER section >= 10),
    spread AS (
        SELECT *, median(abs(delta_pct - median_pct)) OVER (PARTITION BY indicator_code, year)
                      AS mad_pct
        FROM centred)
SELECT *, 0.6745 * (delta_pct - median_pct) / mad_pct AS score
FROM spread WHERE mad_pct <> 0 AND abs(score) > 3.5
"""

INDICATOR_CORRELATIONS = f"""
WITH {FINITE_CTE}
SELECT year, a.indicator_code AS indicator_a, b.indicator_code AS indicator_b,
       count(*) AS countries, corr(a.value, b.value) AS correlation
FROM finite a JOIN finite b USING (country_code, year)
WHERE a.indicator_code < b.indicator_code
GROUP BY ALL
HAVING count(*) >= 10 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
"""

TREND_FORECAST = f"""
WITH {FINITE_CTE},
    fits AS (
        SELECT country_code, indicator_code, count(*) AS observations, max(year) AS last_year,
               avg(year) AS mean_year, avg(value) AS mean_value, regr_slope(value, year) AS slope
        FROM finite GROUP BY ALL HAVING count(*) >= 5)
SELECT country_code, indicator_code, last_year + horizon AS year, horizon,
       mean_value + slope * (last_year + horizon - mean_year) AS forecast, observations
FROM (SELECT *, unnest([1, 2, 3]) AS horizon FROM fits)
"""

GROWTH_CONVERGENCE_FIT = f"""
WITH {FINITE_CTE},
    wealth AS (FROM finite WHERE indicator_code = {GDP_PER_CAP} AND value > 0),
    points AS (
        SELECT coalesce(z.region, '') AS region, ln(a.value) AS x,
               ln(z.value / a.value) / (z.year - a.year) AS y
        FROM wealth a JOIN wealth z USING (country_code)
        WHERE a.year = (SELECT min(year) FROM wealth) AND z.year = (SELECT max(year) FROM wealth)
          AND a.year < z.year)
SELECT region, count(*) AS countries,
       CASE WHEN countries >= 3 AND min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       avg(y) - slope * avg(x) AS intercept,
       CASE WHEN slope IS NOT NULL AND min(y) < max(y) THEN corr(x, y) ** 2 END AS r_squared
FROM points GROUP BY region
"""

_POPULATION_CTES = f"""{FINITE_CTE},
    people AS (
        SELECT country_code, year, coalesce(region, '') AS region, value AS population FROM finite
        WHERE indicator_code = {POP} AND value > 0)"""

WEIGHTED_REGION_RATES = f"""
WITH {_POPULATION_CTES}
SELECT year, p.region, count(value) AS countries,
       sum(value * population) / sum(population) FILTER (value IS NOT NULL) AS rate,
       coalesce(sum(population) FILTER (value IS NOT NULL), 0) / sum(population) * 100
           AS coverage_pct
FROM people p LEFT JOIN (FROM finite WHERE indicator_code = {UEM}) USING (country_code, year)
GROUP BY ALL
"""

INCOME_INEQUALITY = f"""
WITH {_POPULATION_CTES},
    levels AS (
        SELECT year, value / sum(value) OVER world AS weight, value / population AS own,
               sum(value) OVER regions / sum(population) OVER regions AS regional,
               sum(value) OVER world / sum(population) OVER world AS overall
        FROM people p JOIN finite USING (country_code, year)
        WHERE indicator_code = {GDP} AND value > 0
        WINDOW world AS (PARTITION BY year), regions AS (PARTITION BY year, p.region))
SELECT year, count(*) AS countries, sum(weight * ln(own / overall)) AS theil,
       sum(weight * ln(regional / overall)) AS between_regions,
       sum(weight * ln(own / regional)) AS within_regions
FROM levels GROUP BY year
"""
