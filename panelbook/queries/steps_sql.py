"""DuckDB SQL equivalents of the queries in :mod:`panelbook.queries.steps`."""

from panelbook.queries.dashboard_sql import (
    REGION_LEADERS,
    SAVED_SELECTION_CTES,
    DASHBOARD_ROWS_CTE,
    UNIT_LABEL,
)
from panelbook.queries.inputs_sql import (
    CATALOG_CTES,
    CLEAN_CTES,
    FEATURED_CTES,
    KEY,
    PRESENT_CTE,
    nan_to_null,
    scale_to_display_unit,
)

EXCLUDE_AGGREGATES = f"WITH {CATALOG_CTES} SELECT * EXCLUDE (fetched_at) FROM listings"

COUNTRY_CATALOG = (
    f"WITH {CATALOG_CTES} SELECT * EXCLUDE (record_id, fetched_at) FROM catalog"
)

FLATTEN_OBSERVATIONS = """
SELECT record_id, o.country.id AS country_code, o.country.value AS country_name,
       o.indicator.id AS indicator_code, o.indicator.value AS indicator_name, o.date AS year,
       o.value
FROM observation_feed o
"""

COERCE_NUMERIC = f"WITH {CLEAN_CTES} FROM typed"

DROP_INCOMPLETE = f"""
WITH {CLEAN_CTES} FROM typed
WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL
  AND year IS NOT NULL AND value IS NOT NULL
"""

ENTITY_ATTRIBUTES = """
SELECT country_code, country_name, country_name_de, region, income_level FROM stored_panel
QUALIFY row_no = min(row_no) OVER (PARTITION BY country_code)
"""

DERIVE_RATIO_INDICATOR = f"WITH {CLEAN_CTES}, {FEATURED_CTES} FROM derived"

CSV_SNAPSHOT = f"""
SELECT nullif(COLUMNS(* EXCLUDE (row_no, year, value)), ''), year, {nan_to_null("value")} AS value
FROM stored_panel
"""

DIMENSION_KEY_SCAN = """
SELECT iso2 AS country_code, min(id) AS country_id FROM star_countries
WHERE iso2 IS NOT NULL GROUP BY ALL
"""

RESOLVE_KEYS = f"""
WITH {CLEAN_CTES}
SELECT min(c.id) AS country_id, min(i.id) AS indicator_id, year, value
FROM clean JOIN star_countries c ON iso2 = country_code
JOIN star_indicators i ON code = indicator_code
GROUP BY {KEY}, value
"""

TRANSLATE_LABELS = f"""
WITH {DASHBOARD_ROWS_CTE} SELECT {KEY}, indicator_name_de, region_de, income_level_de FROM shown
"""

SCALE_UNITS = f"""
WITH {PRESENT_CTE} SELECT {KEY}, {scale_to_display_unit("value")} AS value_scaled, {UNIT_LABEL} AS unit FROM present
"""

LATEST_YEAR_SLICE = f"WITH {PRESENT_CTE} FROM present QUALIFY year = max(year) OVER ()"

SELECTION_FILTER = (
    f"WITH {SAVED_SELECTION_CTES} SELECT selection_id, {KEY}, value FROM scopes"
)

REGION_ARGMAX = f"WITH {DASHBOARD_ROWS_CTE} {REGION_LEADERS}"
