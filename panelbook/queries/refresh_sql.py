"""DuckDB SQL equivalents of the queries in :mod:`panelbook.queries.refresh`."""

from panelbook.queries.inputs_sql import (
    CATALOG_CTES,
    CLEAN_CTES,
    FEATURED_CTES,
    FEED_CTES,
    GDP,
    GDP_PER_CAP,
    RECORDED_RESPONSES_CTES,
    KEY,
    LANDED_CTES,
    PANEL_COLUMNS,
    POP,
    PRESENT_CTE,
    UEM,
    cleaning_ctes,
    nan_to_null,
    percent_change,
    ratio,
    star_schema_ctes,
    round_two_decimals,
)

_REFRESH_CTES = f"{LANDED_CTES}, {cleaning_ctes('landed_raw')}, {FEATURED_CTES}"
_GDP_OVER_POPULATION = ratio(
    f"max(value) FILTER (indicator_code = {GDP})",
    f"max(value) FILTER (indicator_code = {POP})",
)

FULL_REFRESH = f"""
WITH {_REFRESH_CTES}
SELECT nullif(COLUMNS(* EXCLUDE (row_no, year, value)), ''), year, value FROM featured
"""

SERVICE_REFRESH = f"""
WITH {RECORDED_RESPONSES_CTES}, api_pages AS (FROM heard WHERE is_first), {_REFRESH_CTES}
SELECT row_number() OVER (ORDER BY row_no NULLS LAST, country_code, year) AS position,
       nullif(COLUMNS(* EXCLUDE (row_no, year, value)), ''), year, value
FROM featured WHERE country_code <> '' AND indicator_code <> '' AND value IS NOT NULL
"""

REFRESH_RESTART = f"""
WITH {_REFRESH_CTES}, {star_schema_ctes("stored_panel", "old")}, {star_schema_ctes("featured", "new")}
FROM new_facts UNION ALL FROM old_facts WHERE EXISTS (FROM new_refusals)
"""

CLEAN_PANEL = f"WITH {CLEAN_CTES} FROM localized"

RAW_ROW_AUDIT = f"""
WITH {CLEAN_CTES}
SELECT r.row_no, r.country_code, r.indicator_code, r.year, r.value,
       CASE WHEN r.country_code IS NULL THEN 'missing_country'
            WHEN r.indicator_code IS NULL THEN 'missing_indicator'
            WHEN t.year IS NULL THEN 'bad_year'
            WHEN r.value IS NULL THEN 'missing_value'
            WHEN t.value IS NULL THEN 'bad_value' ELSE 'duplicate' END AS reason,
       c.row_no AS kept_row_no, t.value <> c.value AS value_differs
FROM raw_panel r JOIN typed t USING (row_no)
LEFT JOIN clean c ON t.country_code = c.country_code AND t.indicator_code = c.indicator_code
                 AND c.year = CASE WHEN t.value IS NOT NULL THEN t.year END
WHERE c.row_no IS DISTINCT FROM r.row_no
"""

FEATURED_SNAPSHOT = (
    f"WITH {CLEAN_CTES}, {FEATURED_CTES} SELECT {PANEL_COLUMNS} FROM featured"
)


def _quality_checks_query(stage: str, panel_table: str) -> str:
    return f"""
    SELECT '{stage}' AS stage,
           count(*) FILTER (country_code IS NULL) AS no_missing_country,
           count(*) FILTER (year IS NULL OR year NOT BETWEEN 2000 AND 2024) AS year_in_range,
           count(*) FILTER (value IS NULL OR value < 0) AS values_non_negative,
           count(*) - count(DISTINCT ({KEY})) AS no_duplicates
    FROM {panel_table}"""


QUALITY_REPORT = f"""
WITH {CLEAN_CTES}, {FEATURED_CTES},
    counts AS ({_quality_checks_query("raw", "typed")} UNION ALL {_quality_checks_query("featured", "featured")})
SELECT *, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (stage)) INTO NAME check_name VALUE violations)
"""

PIVOT_INDICATORS = f"""
WITH {CLEAN_CTES}
SELECT country_code, year, max(value) FILTER (indicator_code = {POP}) AS population,
       max(value) FILTER (indicator_code = {GDP}) AS gdp,
       max(value) FILTER (indicator_code = {UEM}) AS unemployment, count(*) AS indicator_count
FROM clean GROUP BY ALL
"""

PER_CAPITA_INDICATORS = f"""
WITH {CLEAN_CTES}
SELECT {KEY}, value, population, {ratio("value", "population")} AS per_capita
FROM clean LEFT JOIN (SELECT country_code, year, value AS population FROM clean
                      WHERE indicator_code = {POP}) USING (country_code, year)
WHERE indicator_code <> {POP}
"""


def population_growth(panel_table: str) -> str:
    """Return CTEs defining ``growth``: population change from the first to the last year."""
    return f"""
    population AS (FROM {panel_table} WHERE indicator_code = {POP}),
    growth AS (
        SELECT country_code, n.country_name, n.country_name_de, a.value AS v_start,
               z.value AS v_end,
               {round_two_decimals(percent_change("a.value", "z.value"))} AS rel_change_pct
        FROM population a JOIN population z USING (country_code)
        JOIN (FROM population QUALIFY row_no = min(row_no) OVER (PARTITION BY country_code)) n
            USING (country_code)
        WHERE a.year = (SELECT min(year) FROM population)
          AND z.year = (SELECT max(year) FROM population))"""


def _report_query(
    table: str, measure: str, direction: str, extra_columns: str = ""
) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY {measure} NULLS LAST, country_code) AS position,
           country_code, country_name_de AS label, {extra_columns} {measure}
    FROM (FROM {table} ORDER BY {measure} {direction} NULLS LAST, country_code LIMIT 10)"""


_GROWTH_CTES = f"{CLEAN_CTES}, {population_growth('localized')}"
_IS_LATEST_YEAR = "year = (SELECT max(year) FROM clean)"

POPULATION_CHANGE = f"WITH {_GROWTH_CTES} FROM growth"
REPORT_POPULATION_CHANGE_TOP = (
    f"WITH {_GROWTH_CTES} {_report_query('growth', 'rel_change_pct', 'DESC')}"
)
REPORT_POPULATION_CHANGE_BOTTOM = (
    f"WITH {_GROWTH_CTES} {_report_query('growth', 'rel_change_pct', 'ASC')}"
)

REPORT_TOP_POPULATION = f"""
WITH {CLEAN_CTES}, competitors AS (FROM localized WHERE indicator_code = {POP} AND {_IS_LATEST_YEAR})
{_report_query("competitors", "value", "DESC", "year,")}
"""

REPORT_TOP_GDP_PER_CAPITA = f"""
WITH {CLEAN_CTES}, {FEATURED_CTES}, competitors AS (FROM derived WHERE {_IS_LATEST_YEAR})
{_report_query("competitors", "value", "DESC", "year,")}
"""

REFRESH_DIFF = f"""
WITH {CLEAN_CTES}, {PRESENT_CTE}
SELECT {KEY},
       CASE WHEN p.value IS NULL THEN 'added' WHEN c.value IS NULL THEN 'removed'
            ELSE 'revised' END AS change,
       p.value AS old_value, c.value AS new_value,
       {percent_change("p.value", "c.value")} AS revision_pct
FROM present p FULL JOIN clean c USING ({KEY})
WHERE indicator_code <> {GDP_PER_CAP} AND p.value IS DISTINCT FROM c.value
"""

PANEL_UPSERT = f"""
WITH {CATALOG_CTES}, {FEED_CTES},
    stored AS (SELECT {KEY}, {nan_to_null("value")} AS value FROM stored_panel),
    winners AS (SELECT {KEY}, value FROM newest SEMI JOIN catalog ON iso2 = country_code),
    merged AS (FROM stored ANTI JOIN winners USING ({KEY}) UNION ALL FROM winners),
    ratios AS (
        SELECT country_code, {GDP_PER_CAP} AS indicator_code, year, per_head AS value
        FROM (SELECT country_code, year, {_GDP_OVER_POPULATION} AS per_head
              FROM merged SEMI JOIN winners USING (country_code, year) GROUP BY ALL))
SELECT {KEY}, m.value,
       CASE WHEN s.year IS NULL THEN 'inserted'
            WHEN m.value IS DISTINCT FROM s.value THEN 'updated' ELSE 'kept' END AS action
FROM (FROM merged ANTI JOIN ratios USING ({KEY}) UNION ALL FROM ratios) m
LEFT JOIN stored s USING ({KEY})
"""

INDICATOR_BACKFILL = f"""
WITH {CLEAN_CTES},
    reported AS (
        SELECT {KEY}, {nan_to_null("value")} AS value, 'stored' AS origin FROM stored_panel
        WHERE indicator_code NOT IN ({GDP}, {GDP_PER_CAP})
        UNION ALL SELECT {KEY}, value, 'fetched' FROM clean WHERE indicator_code = {GDP})
FROM reported
UNION ALL
SELECT country_code, {GDP_PER_CAP}, year, {_GDP_OVER_POPULATION}, 'derived' FROM reported
WHERE EXISTS (FROM reported WHERE indicator_code = {GDP})
  AND EXISTS (FROM reported WHERE indicator_code = {POP})
GROUP BY country_code, year
"""


def _added_countries_query(
    job: str, output_table: str, existing_table: str, source_table: str
) -> str:
    return f"""
    SELECT '{job}' AS job, country_code, coalesce(name_de, name) AS country_name_de, row_count
    FROM (SELECT country_code, count(*) AS row_count FROM {output_table} GROUP BY ALL)
    ANTI JOIN {existing_table} USING (country_code)
    JOIN (SELECT country_code, first(country_name ORDER BY row_no) AS name FROM {source_table}
          GROUP BY ALL) USING (country_code)
    LEFT JOIN territory_names USING (country_code)"""


UPDATE_COUNTRY_NAMES = f"""
WITH upserted AS ({PANEL_UPSERT}), backfilled AS ({INDICATOR_BACKFILL}), {CLEAN_CTES}, {FEED_CTES},
    arrivals AS (
        SELECT record_id AS row_no, country.id AS country_code, country.value AS country_name
        FROM observation_feed SEMI JOIN newest USING (record_id)),
    clean_gdp AS (FROM clean WHERE indicator_code = {GDP}),
    members AS (SELECT iso2 AS country_code FROM star_countries)
{_added_countries_query("panel_upsert", "upserted", "stored_panel", "arrivals")}
UNION ALL {_added_countries_query("indicator_backfill", "backfilled", "stored_panel", "clean_gdp")}
UNION ALL {_added_countries_query("star_upsert", "clean", "members", "clean")}
"""
