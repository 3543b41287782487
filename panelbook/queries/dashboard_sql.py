"""DuckDB SQL equivalents of the queries in :mod:`panelbook.queries.dashboard`."""

from panelbook.queries.inputs_sql import (
    UNIT_DIVISOR,
    FEATURED_CTES,
    GDP,
    GDP_PER_CAP,
    KEY,
    LANDED_CTES,
    PANEL_COLUMNS,
    POP,
    UEM,
    cleaning_ctes,
    parse_decimal,
    nan_to_null,
    percent_change,
    ratio,
    scale_to_display_unit,
    round_two_decimals,
    whole,
)
from panelbook.queries.refresh_sql import population_growth

UNIT_LABEL = f"""CASE indicator_code WHEN {POP} THEN 'Millionen' WHEN {GDP} THEN 'Milliarden US$'
    WHEN {GDP_PER_CAP} THEN 'Tsd. US$' WHEN {UEM} THEN '%' ELSE 'Wert' END"""
IS_LATEST_YEAR = "year = (SELECT max(year) FROM shown)"


def _dashboard_rows_cte(panel: str) -> str:
    return f"""
    shown AS (
        SELECT p.*,
               CASE WHEN region <> '' THEN coalesce(r.label_de, region) END AS region_de,
               CASE WHEN income_level <> '' THEN coalesce(g.label_de, income_level) END
                   AS income_level_de,
               coalesce(i.label_de, indicator_name) AS indicator_name_de
        FROM {panel} p
        LEFT JOIN display_labels r ON r.kind = 'region' AND r.term = region
        LEFT JOIN display_labels g ON g.kind = 'income' AND g.term = income_level
        LEFT JOIN display_labels i ON i.kind = 'indicator' AND i.term = indicator_code
        WHERE NOT isnan(value)),
    selected AS (FROM shown WHERE indicator_code = {POP} AND region <> '' AND income_level <> '')"""


# Defines ``shown`` (all dashboard rows) and ``selected`` (rows matching the default selection).
DASHBOARD_ROWS_CTE = _dashboard_rows_cte("stored_panel")

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_CSV_LINE_PATTERN = ",".join([_CSV_FIELD_PATTERN] * 9)
_FIELD_NAMES = [name.strip() for name in PANEL_COLUMNS.split(",")]
_SNAPSHOT_LOAD_CTES = f"""
    quoted AS (
        SELECT line_no, unnest(regexp_extract(line, '^{_CSV_LINE_PATTERN}$', {_FIELD_NAMES}))
        FROM snapshot_lines WHERE regexp_full_match(line, '{_CSV_LINE_PATTERN}')),
    fields AS (
        SELECT line_no, nullif(replace(
            regexp_replace(COLUMNS(* EXCLUDE (line_no)), '^"|"$', '', 'g'), '""', '"'), '')
        FROM quoted),
    loaded AS (
        FROM (SELECT * REPLACE ({whole("year")} AS year,
                  CASE WHEN value IN ('inf', '-inf') THEN value::DOUBLE
                       ELSE {parse_decimal("value")} END AS value) FROM fields)
        WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL
          AND year IS NOT NULL AND value IS NOT NULL)"""

_FILTER_FACETS = f"""
SELECT 'indicator' AS facet,
       row_number() OVER (ORDER BY indicator_name NULLS LAST, indicator_code) AS position,
       indicator_code AS value, indicator_name_de AS label,
       CASE WHEN bool_or(indicator_code = {POP}) OVER () THEN indicator_code = {POP}
            ELSE position = 1 END AS is_default
FROM (SELECT DISTINCT indicator_code, indicator_name, indicator_name_de FROM shown)
UNION ALL
SELECT 'region', row_number() OVER (ORDER BY region_de), region_de, region_de, true
FROM shown WHERE region_de IS NOT NULL GROUP BY region_de
UNION ALL
SELECT 'income', row_number() OVER (ORDER BY income_level_de), income_level_de, income_level_de,
       true
FROM shown WHERE income_level_de IS NOT NULL GROUP BY income_level_de
UNION ALL
SELECT 'country', row_number() OVER (ORDER BY min(row_no)), country_code, country_name_de, false
FROM shown GROUP BY country_code, country_name_de
UNION ALL SELECT 'year_min', 1, min(year)::TEXT, min(year)::TEXT, true FROM shown HAVING count() > 0
UNION ALL SELECT 'year_max', 1, max(year)::TEXT, max(year)::TEXT, true FROM shown HAVING count() > 0
"""

_OVERVIEW_KPIS = """
SELECT count(DISTINCT country_code) FILTER (region <> '' AND income_level <> '') AS countries,
       count(DISTINCT indicator_code) AS indicators, count(DISTINCT year) AS years,
       (SELECT count(*) FROM selected) AS selected_rows,
       NOT EXISTS (FROM selected WHERE value <= 0) AS log_scale_ok
FROM shown
"""


def _top_and_bottom_k(source: str, measure: str, partition_clause: str = "") -> str:
    return " UNION ALL ".join(
        f"""SELECT '{side}' AS side,
                row_number() OVER ({partition_clause} ORDER BY {measure} {direction}, country_code) AS position,
                * FROM {source} QUALIFY position <= 10"""
        for side, direction in (("top", "DESC"), ("bottom", "ASC"))
    )


_LATEST_RANKING = f"""
SELECT side, position, country_code, country_name_de, year, value,
       {scale_to_display_unit("value")} AS value_scaled, {UNIT_LABEL} AS unit
FROM ({_top_and_bottom_k(f"selected WHERE {IS_LATEST_YEAR}", "value")})
"""


def _top_movers(source: str, columns: str) -> str:
    return f"""
    WITH changes AS (
        SELECT *, lag(value) OVER (PARTITION BY selection_id, country_code ORDER BY year)
                      AS prev_value,
               {percent_change("prev_value", "value")} AS delta_pct
        FROM {source} QUALIFY delta_pct IS NOT NULL),
    leaders AS (
        FROM (FROM changes QUALIFY year = max(year) OVER (PARTITION BY selection_id))
        QUALIFY row_number() OVER (
            PARTITION BY selection_id ORDER BY delta_pct DESC, country_code) <= 10)
    SELECT {columns} FROM changes SEMI JOIN leaders USING (selection_id, country_code)"""


def _largest_increases(source: str, columns: str) -> str:
    return f"""
    WITH ends AS (
        SELECT a.selection_id, a.indicator_code, a.country_code, a.country_name_de,
               a.year AS start_year, z.year AS end_year, a.value AS v_start, z.value AS v_end,
               {nan_to_null("z.value - a.value")} AS delta
        FROM (FROM {source} QUALIFY year = min(year) OVER (PARTITION BY selection_id)) a
        JOIN (FROM {source} QUALIFY year = max(year) OVER (PARTITION BY selection_id)) z
          ON a.selection_id = z.selection_id AND a.country_code = z.country_code
         AND a.country_name_de IS NOT DISTINCT FROM z.country_name_de)
    SELECT {columns}
    FROM (SELECT *, row_number() OVER (
              PARTITION BY selection_id ORDER BY delta DESC NULLS LAST, country_code) AS position
          FROM ends QUALIFY position <= 10)"""


_SINGLE_SELECTION_SCOPE = "(SELECT *, 0 AS selection_id FROM selected)"
_YOY_TOP_MOVERS = _top_movers(
    _SINGLE_SELECTION_SCOPE,
    "country_code, country_name_de, year, value, prev_value, delta_pct",
)
_START_END_COMPARISON = _largest_increases(
    _SINGLE_SELECTION_SCOPE,
    f"""position, country_code, country_name_de, start_year, end_year, v_start, v_end, delta,
        {scale_to_display_unit("v_start")} AS v_start_scaled, {scale_to_display_unit("v_end")} AS v_end_scaled""",
)

_POPULATION_GROWTH_EXTREMES = f"""
WITH {population_growth("shown")}
SELECT side, position, country_code, country_name_de, v_start, v_end, rel_change_pct
FROM ({_top_and_bottom_k("growth WHERE rel_change_pct IS NOT NULL", "rel_change_pct")})
"""

REGION_LEADERS = f"""
SELECT region_de, country_name_de AS leader FROM shown
WHERE indicator_code = {POP} AND {IS_LATEST_YEAR} AND country_name_de IS NOT NULL AND region <> ''
QUALIFY row_number() OVER (PARTITION BY region_de ORDER BY value DESC, row_no) = 1
"""

_REGION_SHARE = f"""
WITH sums AS (
        SELECT region_de, value_scaled, {nan_to_null("sum(value_scaled) OVER ()")} AS total
        FROM (SELECT DISTINCT region_de FROM shown WHERE region_de IS NOT NULL)
        LEFT JOIN (SELECT region_de, sum({scale_to_display_unit("value")}) AS value_scaled FROM selected
                   WHERE {IS_LATEST_YEAR} GROUP BY ALL) USING (region_de)),
    shares AS (
        SELECT *, {ratio("value_scaled", "total")} * 100 AS anteil_pct FROM sums WHERE total > 0)
SELECT row_number() OVER (ORDER BY coalesce(anteil_pct, 0) DESC, region_de) AS position, region_de,
       value_scaled, anteil_pct,
       coalesce(printf('%.2f%%', {round_two_decimals("anteil_pct")}), 'Keine Daten verfuegbar')
           AS anzeige,
       coalesce(anteil_pct, 0) AS wert_bar, anteil_pct IS NOT NULL AS hat_daten, leader
FROM shares LEFT JOIN ({REGION_LEADERS}) USING (region_de)
"""

_DISPLAY_TABLE = f"""
SELECT row_number() OVER (ORDER BY year, country_name_de NULLS LAST, country_code) AS nr,
       country_name_de AS land, indicator_name_de AS indikator, year AS jahr,
       {scale_to_display_unit("value")} AS wert, {UNIT_LABEL} AS einheit, region_de AS region,
       income_level_de AS einkommensgruppe
FROM selected
"""

_FILTERED_EXPORT = f"""
SELECT * REPLACE (nullif(country_name, '') AS country_name,
                  nullif(country_name_de, '') AS country_name_de,
                  nullif(indicator_name, '') AS indicator_name)
FROM (SELECT {PANEL_COLUMNS}, region_de, income_level_de FROM selected)
"""

FILTER_FACETS = f"WITH {DASHBOARD_ROWS_CTE} FROM ({_FILTER_FACETS})"
OVERVIEW_KPIS = f"WITH {DASHBOARD_ROWS_CTE} FROM ({_OVERVIEW_KPIS})"
LATEST_RANKING = f"WITH {DASHBOARD_ROWS_CTE} FROM ({_LATEST_RANKING})"
YOY_TOP_MOVERS = f"WITH {DASHBOARD_ROWS_CTE} FROM ({_YOY_TOP_MOVERS})"
START_END_COMPARISON = f"WITH {DASHBOARD_ROWS_CTE} FROM ({_START_END_COMPARISON})"
POPULATION_GROWTH_EXTREMES = (
    f"WITH {DASHBOARD_ROWS_CTE} FROM ({_POPULATION_GROWTH_EXTREMES})"
)
REGION_SHARE = f"WITH {DASHBOARD_ROWS_CTE} FROM ({_REGION_SHARE})"
DISPLAY_TABLE = f"WITH {DASHBOARD_ROWS_CTE} FROM ({_DISPLAY_TABLE})"
FILTERED_EXPORT = f"WITH {DASHBOARD_ROWS_CTE} FROM ({_FILTERED_EXPORT})"

DASHBOARD_LOAD = f"WITH {_SNAPSHOT_LOAD_CTES} FROM loaded"

_VIEW_TOTALS = " UNION ALL ".join(
    f"""SELECT '{name}' AS view_name, count(*) AS row_count,
            coalesce(sum({measure}::DOUBLE) FILTER (isfinite({measure}::DOUBLE)), 0) AS total
        FROM ({view})"""
    for name, view, measure in (
        ("filter_facets", _FILTER_FACETS, "position"),
        ("overview_kpis", _OVERVIEW_KPIS, "countries"),
        ("latest_ranking", _LATEST_RANKING, "value"),
        ("yoy_top_movers", _YOY_TOP_MOVERS, "delta_pct"),
        ("start_end_comparison", _START_END_COMPARISON, "delta"),
        ("population_growth_extremes", _POPULATION_GROWTH_EXTREMES, "rel_change_pct"),
        ("region_share", _REGION_SHARE, "value_scaled"),
        ("display_table", _DISPLAY_TABLE, "wert"),
        ("filtered_export", _FILTERED_EXPORT, "value"),
    )
)

DASHBOARD_BUILD = f"""
WITH {_SNAPSHOT_LOAD_CTES},
    snapshot AS (
        SELECT line_no AS row_no, * FROM loaded
        QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY line_no) = 1),
    {_dashboard_rows_cte("snapshot")}
{_VIEW_TOTALS}
"""


def _front_page_query(phase: str, panel: str) -> str:
    return f"""(
    WITH coded AS (FROM {panel} WHERE country_code <> '' AND indicator_code <> ''),
        {_dashboard_rows_cte("coded")}
    SELECT '{phase}' AS phase, position, country_code, year, value,
           (SELECT count(DISTINCT indicator_code) FROM shown) AS indicators,
           (SELECT count(DISTINCT year) FROM shown) AS years
    FROM ({_LATEST_RANKING}) WHERE side = 'top')"""


DASHBOARD_REFRESH = f"""
WITH {LANDED_CTES}, {cleaning_ctes("landed_raw")}, {FEATURED_CTES}
{_front_page_query("before", "stored_panel")} UNION ALL {_front_page_query("after", "featured")}
"""

DEFAULT_SELECTION = f"""
WITH {_SNAPSHOT_LOAD_CTES},
    kept AS (
        FROM loaded JOIN snapshot_lines USING (line_no)
        QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name, {KEY})),
    {_dashboard_rows_cte("kept")},
    settings AS (
        SELECT file_name, indicator_code, indicator_name_de AS label,
               min(year) OVER file AS year_from, max(year) OVER file AS year_to
        FROM shown WINDOW file AS (PARTITION BY file_name)
        QUALIFY row_number() OVER (
            file ORDER BY indicator_code <> {POP}, indicator_name NULLS LAST, indicator_code) = 1)
SELECT file_name, indicator_code, label, year_from, year_to, count(value) AS selected_rows,
       first(country_code ORDER BY value DESC, country_code) FILTER (year = year_to) AS leader_code
FROM settings LEFT JOIN (FROM shown WHERE region <> '' AND income_level <> '')
    USING (file_name, indicator_code)
GROUP BY file_name, indicator_code, label, year_from, year_to
"""

INDICATOR_PROFILE = f"""
WITH {DASHBOARD_ROWS_CTE}
SELECT indicator_code, first(indicator_name_de ORDER BY row_no) AS label, {UNIT_LABEL} AS unit,
       {UNIT_DIVISOR} AS divisor, count(*) AS row_count, count(DISTINCT country_code) AS countries,
       count(DISTINCT year) AS years, min(year) AS first_year, max(year) AS last_year,
       {scale_to_display_unit("min(value)")} AS min_scaled, {scale_to_display_unit("max(value)")} AS max_scaled,
       bool_and(value > 0) AS log_scale_ok, bool_or({IS_LATEST_YEAR}) AS is_current
FROM shown GROUP BY indicator_code
"""

# Applies each saved selection's filters in turn: ``in_groups`` (region and income group),
# ``all_countries`` (indicator and year range) and ``scopes`` (country list).
SAVED_SELECTION_CTES = f"""{DASHBOARD_ROWS_CTE},
    in_groups AS (
        SELECT s.* RENAME (indicator_code AS chosen), r.* FROM saved_selections s JOIN shown r
          ON region_de IS NOT NULL AND (regions IS NULL OR list_contains(regions, region_de))
         AND income_level_de IS NOT NULL
         AND (incomes IS NULL OR list_contains(incomes, income_level_de))),
    all_countries AS (
        FROM in_groups WHERE indicator_code = chosen AND year BETWEEN year_from AND year_to),
    scopes AS (
        FROM all_countries
        WHERE coalesce(len(countries), 0) = 0 OR list_contains(countries, country_code))"""

SELECTION_OVERVIEW = f"""
WITH {SAVED_SELECTION_CTES}
SELECT selection_id,
       (SELECT count(*) FROM scopes WHERE selection_id = s.selection_id) AS selected_rows,
       NOT EXISTS (FROM scopes WHERE selection_id = s.selection_id AND value <= 0) AS log_scale_ok,
       CASE WHEN len(s.countries) > 0
            THEN (SELECT count(DISTINCT country_code) FROM scopes
                  WHERE selection_id = s.selection_id)
            ELSE (SELECT count(DISTINCT country_code) FROM in_groups
                  WHERE selection_id = s.selection_id) END AS countries,
       (SELECT count(DISTINCT indicator_code) FROM shown) AS indicators,
       (SELECT count(DISTINCT year) FROM shown) AS years
FROM saved_selections s
"""

SELECTION_RANKINGS = f"""
WITH {SAVED_SELECTION_CTES}
SELECT selection_id, side, position, country_code, value, {scale_to_display_unit("value")} AS value_scaled
FROM ({_top_and_bottom_k(f"all_countries WHERE {IS_LATEST_YEAR}", "value", "PARTITION BY selection_id")})
"""

SELECTION_TOP_MOVERS = f"""
WITH {SAVED_SELECTION_CTES} FROM ({_top_movers("scopes", "selection_id, country_code, year, delta_pct")})
"""

_SELECTION_INCREASES = _largest_increases(
    "scopes",
    "selection_id, position, country_code, start_year, end_year, v_start, v_end, delta",
)
SELECTION_START_END = f"WITH {SAVED_SELECTION_CTES} FROM ({_SELECTION_INCREASES})"

SELECTION_REGION_SHARES = f"""
WITH {SAVED_SELECTION_CTES},
    listed AS (
        SELECT selection_id, unnest(list_distinct(
                   coalesce(regions, (SELECT list(DISTINCT region_de) FROM shown)))) AS region_de
        FROM saved_selections),
    sums AS (
        SELECT *, {nan_to_null("sum(value_scaled) OVER (PARTITION BY selection_id)")} AS total
        FROM listed LEFT JOIN (
            SELECT selection_id, region_de, sum({scale_to_display_unit("value")}) AS value_scaled FROM scopes
            WHERE {IS_LATEST_YEAR} GROUP BY ALL) USING (selection_id, region_de))
SELECT selection_id, region_de, value_scaled, {ratio("value_scaled", "total")} * 100 AS anteil_pct
FROM sums WHERE total > 0
"""
