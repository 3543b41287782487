"""DuckDB expressions and common table expressions shared by the ``*_sql`` modules."""

POP = "'SP.POP.TOTL'"
GDP = "'NY.GDP.MKTP.CD'"
UEM = "'SL.UEM.TOTL.ZS'"
GDP_PER_CAP = "'GDP.PER.CAP.CALC'"
KEY = "country_code, indicator_code, year"
PANEL_COLUMNS = """country_code, country_name, country_name_de, region, income_level,
    indicator_code, indicator_name, year, value"""


def parse_decimal(expr: str) -> str:
    """Parse a decimal string as a double, or null if it is invalid or not finite."""
    return rf"""(CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END)"""


def whole(expr: str) -> str:
    """Parse a decimal string as an integer, or null if it is invalid or fractional."""
    parsed = parse_decimal(expr)
    return (
        f"(CASE WHEN {parsed} = floor({parsed}) THEN TRY_CAST({parsed} AS BIGINT) END)"
    )


def nan_to_null(expr: str) -> str:
    """Replace NaN with null."""
    return f"nullif({expr}, 'NaN'::DOUBLE)"


def ratio(numerator: str, denominator: str) -> str:
    """Divide with IEEE 754 semantics, returning null instead of NaN."""
    return nan_to_null(f"({numerator}) / ({denominator})")


def percent_change(old: str, new: str) -> str:
    """Compute the percent change from ``old`` to ``new``."""
    return f"({ratio(f'{new} - {old}', old)} * 100)"


def round_two_decimals(expr: str) -> str:
    """Round to two decimals: multiply by 100, round half to even, then divide by 100."""
    return f"""(CASE WHEN isfinite({expr}) THEN round_even(({expr}) * 100, 0) / 100
        ELSE {expr} END)"""


UNIT_DIVISOR = f"""(CASE indicator_code WHEN {POP} THEN 1e6 WHEN {GDP} THEN 1e9 WHEN {GDP_PER_CAP} THEN 1e3
    ELSE 1e0 END)"""


def scale_to_display_unit(value: str) -> str:
    """Scale a value to the display unit of the row's indicator, rounded to two decimals."""
    return round_two_decimals(f"{value} / {UNIT_DIVISOR}")


def is_sovereign(income_level: str, *location_fields: str) -> str:
    """Check that ``income_level`` is not 'Not classified' and no location field is blank."""
    non_blank_checks = [
        rf"regexp_matches(coalesce({field}, ''), '[^\s\v\x85\p{{Z}}]')"
        for field in location_fields
    ]
    return " AND ".join(
        [f"coalesce({income_level}, '') <> 'Not classified'", *non_blank_checks]
    )


def cleaning_ctes(raw_table: str) -> str:
    """Build the ``typed``, ``clean`` and ``localized`` CTEs from a raw panel."""
    return f"""
    typed AS (
        SELECT * REPLACE ({whole("year")} AS year, {parse_decimal("value")} AS value) FROM {raw_table}),
    clean AS (
        SELECT * FROM typed
        WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL
          AND year IS NOT NULL AND value IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY row_no) = 1),
    localized AS (
        SELECT clean.*, coalesce(name_de, country_name) AS country_name_de
        FROM clean LEFT JOIN territory_names USING (country_code))"""


CLEAN_CTES = cleaning_ctes("raw_panel")

# Defines ``derived`` and ``featured``. Must follow the cleaning CTEs.
FEATURED_CTES = f"""
    first_rows AS (
        SELECT * FROM localized
        QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY row_no) = 1),
    derived AS (
        SELECT country_code, f.country_name, f.country_name_de, f.region, f.income_level,
               {GDP_PER_CAP} AS indicator_code, 'GDP per capita (calc)' AS indicator_name, y.year,
               {ratio("gdp", "population")} AS value
        FROM (SELECT country_code, year,
                     max(value) FILTER (indicator_code = {GDP}) AS gdp,
                     max(value) FILTER (indicator_code = {POP}) AS population
              FROM clean GROUP BY ALL) y
        JOIN first_rows f USING (country_code)
        WHERE EXISTS (FROM clean WHERE indicator_code = {GDP})
          AND EXISTS (FROM clean WHERE indicator_code = {POP})),
    featured AS (
        SELECT row_no, {PANEL_COLUMNS} FROM localized ANTI JOIN derived USING ({KEY})
        UNION ALL SELECT NULL, {PANEL_COLUMNS} FROM derived)"""

PRESENT_CTE = "present AS (FROM stored_panel WHERE NOT isnan(value))"
FINITE_CTE = "finite AS (FROM stored_panel WHERE isfinite(value))"

# Defines ``listings`` (all valid country records) and ``catalog`` (the latest record per code).
CATALOG_CTES = f"""
    listings AS (
        SELECT record_id, fetched_at, iso2code AS iso2, id AS iso3, name,
               coalesce(r.region.value, '') AS region,
               coalesce(incomelevel.value, '') AS income_level,
               {is_sovereign("incomelevel.value", "capitalcity", "latitude", "longitude")}
                   AS is_sovereign
        FROM country_records r
        WHERE iso2code <> '' AND r.region.value IS DISTINCT FROM 'Aggregates'),
    catalog AS (
        FROM listings QUALIFY row_number() OVER (PARTITION BY iso2 ORDER BY record_id DESC) = 1)"""

# Defines ``feed`` (distinct typed records), ``valid`` and ``newest`` (the latest record per key).
FEED_CTES = f"""
    feed AS (
        SELECT DISTINCT record_id, fetched_at, country.id AS country_code,
               indicator.id AS indicator_code, {whole("o.date")} AS year,
               {parse_decimal("o.value")} AS value
        FROM observation_feed o),
    valid AS (
        FROM feed WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL
                    AND year IS NOT NULL AND value IS NOT NULL),
    newest AS (
        FROM valid QUALIFY row_number() OVER (
            PARTITION BY {KEY} ORDER BY fetched_at DESC, record_id DESC) = 1)"""

# The body of an HTTP 200 response with valid JSON, else null. The regex rejects NaN, infinities and
# trailing commas, which DuckDB's parser accepts but JSON does not allow.
JSON_DOCUMENT = r"""CASE WHEN http_status = 200 AND json_valid(body) AND NOT regexp_matches(
    regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[]}]') THEN body END"""
JSON_ITEMS = (
    "CASE WHEN json_type(doc, '$[1]') = 'ARRAY' THEN json_extract(doc, '$[1][*]') END"
)
PAGES_NEEDED = f"""greatest(1, max({whole("(doc ->> '$[0].pages')")}) FILTER (
    page_no = 1 AND json_array_length(doc) >= 2))"""

# Defines ``responses``: every response, with valid bodies exposed as ``doc`` and ``items``.
RESPONSES_CTE = f"""
    responses AS (SELECT * EXCLUDE (body), {JSON_DOCUMENT} AS doc, {JSON_ITEMS} AS items FROM api_pages)"""

# Defines ``pages`` (the latest response per page), ``pulls`` and ``records`` (from complete pulls).
PAGES_CTES = f"""{RESPONSES_CTE},
    pages AS (
        FROM responses
        QUALIFY row_number() OVER (PARTITION BY pull_id, page_no ORDER BY response_id DESC) = 1),
    pulls AS (SELECT pull_id, {PAGES_NEEDED} AS pages_needed FROM pages GROUP BY ALL),
    good_pages AS (
        FROM pages JOIN pulls USING (pull_id)
        WHERE page_no BETWEEN 1 AND pages_needed AND doc IS NOT NULL),
    records AS (
        SELECT pull_id, page_no, generate_subscripts(items, 1) AS record_no, endpoint,
               unnest(items) AS item
        FROM (FROM good_pages QUALIFY count(*) OVER (PARTITION BY pull_id) = pages_needed))"""

# Defines ``configured`` (the pulls of a default fetch) and ``heard`` (their recorded responses with
# the client timeout applied, and flags for the first and last response to each request).
RECORDED_RESPONSES_CTES = f"""
    configured AS (
        SELECT row_number() OVER (ORDER BY place, source_id) AS pull_id, source_id,
               '/country' || coalesce('/all/indicator/' || code, '') AS endpoint
        FROM (SELECT DISTINCT source_id FROM service_answers),
             (VALUES (0, NULL), (1, {POP}), (2, {GDP}), (3, {UEM})) endpoints(place, code)),
    heard AS (
        SELECT answer_id AS response_id, pull_id, endpoint, page_no,
               CASE WHEN coalesce(delay_ms, 0) <= 30000 THEN a.http_status END AS http_status,
               CASE WHEN coalesce(delay_ms, 0) <= 30000 AND a.http_status IS NOT NULL
                    THEN coalesce(a.body, '') END AS body,
               answer_id = min(answer_id) OVER request AS is_first,
               answer_id = max(answer_id) OVER request AS is_last
        FROM service_answers a JOIN configured USING (source_id, endpoint)
        WHERE per_page = 20000
          AND date_range IS NOT DISTINCT FROM CASE WHEN endpoint <> '/country' THEN '2000:2024' END
        WINDOW request AS (PARTITION BY pull_id, page_no))"""

_ITEM_IS_SOVEREIGN = is_sovereign(
    "item ->> '$.incomeLevel.value'",
    "item ->> '$.capitalCity'",
    "item ->> '$.latitude'",
    "item ->> '$.longitude'",
)

# Defines ``landed_catalog`` and ``landed_raw``.
LANDED_CTES = f"""{PAGES_CTES},
    landed_catalog AS (
        SELECT item ->> '$.iso2Code' AS iso2, item ->> '$.id' AS iso3, item ->> '$.name' AS name,
               coalesce(item ->> '$.region.value', '') AS region,
               coalesce(item ->> '$.incomeLevel.value', '') AS income_level,
               {_ITEM_IS_SOVEREIGN} AS is_sovereign
        FROM records WHERE endpoint = '/country' AND iso2 <> '' AND region <> 'Aggregates'
        QUALIFY row_number() OVER (
            PARTITION BY iso2 ORDER BY pull_id DESC, page_no DESC, record_no DESC) = 1),
    landed_raw AS (
        SELECT row_number() OVER (ORDER BY pull_id, page_no, record_no) AS row_no,
               pull_id, page_no, record_no, iso2 AS country_code,
               item ->> '$.country.value' AS country_name, region, income_level, is_sovereign,
               item ->> '$.indicator.id' AS indicator_code,
               item ->> '$.indicator.value' AS indicator_name,
               item ->> '$.date' AS year, item ->> '$.value' AS value
        FROM records JOIN landed_catalog ON iso2 = (item ->> '$.country.id')
        WHERE starts_with(endpoint, '/country/all/indicator/'))"""


def star_schema_ctes(panel: str, prefix: str) -> str:
    """Build a panel's ``<prefix>_countries``, ``_indicators``, ``_facts`` and ``_refusals`` CTEs.

    ``_refusals`` lists uniqueness violations. If there are any, ``_facts`` is empty.
    """
    return f"""
    {prefix}_countries AS (
        SELECT row_number() OVER (ORDER BY min(row_no) NULLS LAST, country_code) AS id,
               country_code AS iso2, country_name_de AS name, region, income_level
        FROM {panel} GROUP BY country_code, country_name_de, region, income_level),
    {prefix}_indicators AS (
        SELECT row_number() OVER (ORDER BY min(row_no) NULLS LAST) AS id,
               indicator_code AS code, indicator_name AS name
        FROM {panel} GROUP BY indicator_code, indicator_name),
    {prefix}_refusals AS (
        SELECT iso2 FROM {prefix}_countries GROUP BY ALL HAVING count(*) > 1
        UNION ALL SELECT code FROM {prefix}_indicators GROUP BY ALL HAVING count(*) > 1
        UNION ALL SELECT country_code FROM {panel} GROUP BY {KEY} HAVING count(*) > 1),
    {prefix}_facts AS (
        SELECT c.id AS country_id, i.id AS indicator_id, {KEY}, {nan_to_null("value")} AS value
        FROM {panel} JOIN {prefix}_countries c ON iso2 = country_code
        JOIN {prefix}_indicators i ON code = indicator_code
        WHERE NOT EXISTS (FROM {prefix}_refusals))"""
