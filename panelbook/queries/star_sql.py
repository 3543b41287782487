"""DuckDB SQL equivalents of the queries in :mod:`panelbook.queries.star`."""

from panelbook.queries.inputs_sql import CLEAN_CTES, GDP, POP, star_schema_ctes

_STAR_CTES = star_schema_ctes("stored_panel", "built")

STAR_LOAD = (
    f"WITH {_STAR_CTES} SELECT country_id, indicator_id, year, value FROM built_facts"
)
DIM_COUNTRIES = f"WITH {_STAR_CTES} FROM built_countries"
DIM_INDICATORS = f"WITH {_STAR_CTES} FROM built_indicators"

DIMENSION_CONFLICTS = f"""
WITH {CLEAN_CTES},
    members AS (
        SELECT 'country' AS dimension, country_code AS code, min(row_no) AS first_row_no,
               country_name_de AS name, region, income_level, count(*) AS row_count
        FROM localized GROUP BY ALL
        UNION ALL
        SELECT 'indicator', indicator_code, min(row_no), indicator_name, NULL, NULL, count(*)
        FROM localized GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY dimension, code) AS variants FROM members QUALIFY variants > 1
"""

STAR_CONSTRAINT_CHECK = """
SELECT violation, code, country_id, indicator_id, year, row_count FROM (
    SELECT 'duplicate_country' AS violation, iso2 AS code, count(*) AS row_count
    FROM star_countries WHERE iso2 IS NOT NULL GROUP BY ALL HAVING count(*) > 1
    UNION ALL BY NAME
    SELECT 'duplicate_indicator' AS violation, code, count(*) AS row_count
    FROM star_indicators WHERE code IS NOT NULL GROUP BY ALL HAVING count(*) > 1
    UNION ALL BY NAME
    SELECT 'duplicate_fact' AS violation, country_id, indicator_id, year, count(*) AS row_count
    FROM star_facts WHERE country_id IS NOT NULL AND indicator_id IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
    UNION ALL BY NAME
    SELECT 'unknown_country' AS violation, country_id, count(*) AS row_count
    FROM star_facts ANTI JOIN star_countries ON id = country_id
    WHERE country_id IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'unknown_indicator' AS violation, indicator_id, count(*) AS row_count
    FROM star_facts ANTI JOIN star_indicators ON id = indicator_id
    WHERE indicator_id IS NOT NULL GROUP BY ALL)
"""

STAR_TO_PANEL = """
SELECT iso2 AS country_code, c.name AS country_name_de, region, income_level,
       code AS indicator_code, i.name AS indicator_name, year, value
FROM star_facts JOIN star_countries c ON c.id = country_id
JOIN star_indicators i ON i.id = indicator_id
"""


def _dimension_with_new_members(
    table: str, dim_code_col: str, panel_code_col: str, foreign_key: str
) -> str:
    return f"""
    SELECT id, {dim_code_col} AS {panel_code_col} FROM {table}
    UNION ALL
    SELECT row_number() OVER (ORDER BY min(row_no)) + coalesce(greatest(
               (SELECT max(id) FROM {table}), (SELECT max({foreign_key}) FROM star_facts)), 0),
           {panel_code_col}
    FROM clean ANTI JOIN {table} ON {dim_code_col} = {panel_code_col} GROUP BY {panel_code_col}"""


STAR_UPSERT = f"""
WITH {CLEAN_CTES},
    countries AS ({_dimension_with_new_members("star_countries", "iso2", "country_code", "country_id")}),
    indicators AS ({_dimension_with_new_members("star_indicators", "code", "indicator_code", "indicator_id")}),
    arrived AS (
        SELECT country_id, indicator_id, year, value FROM clean
        JOIN (SELECT country_code, min(id) AS country_id FROM countries GROUP BY ALL)
            USING (country_code)
        JOIN (SELECT indicator_code, min(id) AS indicator_id FROM indicators GROUP BY ALL)
            USING (indicator_code)),
    merged AS (
        SELECT *, 'replaced' AS action FROM arrived
        SEMI JOIN star_facts USING (country_id, indicator_id, year)
        UNION ALL
        SELECT *, 'inserted' FROM arrived
        ANTI JOIN star_facts USING (country_id, indicator_id, year)
        UNION ALL
        SELECT *, 'kept' FROM star_facts ANTI JOIN arrived USING (country_id, indicator_id, year))
SELECT country_id, indicator_id, year, value, country_code, indicator_code, action
FROM merged LEFT JOIN countries c ON c.id = country_id
LEFT JOIN indicators i ON i.id = indicator_id
"""


def expand_rollup_levels(table: str) -> str:
    """Return SQL that emits each row at all four rollup levels, with ``*`` in rolled-up columns."""
    return f"""
    SELECT 'region_income' AS level, * FROM {table}
    UNION ALL SELECT 'region', * REPLACE ('*' AS income_level) FROM {table}
    UNION ALL SELECT 'income', * REPLACE ('*' AS region) FROM {table}
    UNION ALL SELECT 'all', * REPLACE ('*' AS region, '*' AS income_level) FROM {table}"""


REGION_INCOME_ROLLUP = f"""
WITH economies AS (
        SELECT country_id, year, coalesce(region, '') AS region,
               coalesce(income_level, '') AS income_level,
               max(value) FILTER (code = {POP}) AS heads, max(value) FILTER (code = {GDP}) AS output
        FROM star_facts JOIN star_countries c ON c.id = country_id
        JOIN star_indicators i ON i.id = indicator_id
        WHERE year IS NOT NULL AND isfinite(value)
        GROUP BY ALL HAVING heads > 0 AND output IS NOT NULL),
    totals AS (
        SELECT year, level, region, income_level, count(*) AS countries, sum(heads) AS population,
               sum(output) AS gdp
        FROM ({expand_rollup_levels("economies")}) GROUP BY ALL)
SELECT t.*, t.gdp / t.population AS gdp_per_capita, t.gdp / nullif(w.gdp, 0) * 100 AS gdp_share_pct
FROM totals t JOIN totals w ON w.year = t.year AND w.level = 'all'
"""
