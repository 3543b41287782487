"""DuckDB SQL equivalents of the final output of the jobs in :mod:`panelbook.queries.streams`."""

from panelbook.queries.inputs_sql import (
    CATALOG_CTES,
    FEED_CTES,
    FINITE_CTE,
    GDP,
    KEY,
    POP,
    RESPONSES_CTE,
    parse_decimal,
    percent_change,
    ratio,
    whole,
)

STREAM_PAGE_INGEST = f"""
WITH {RESPONSES_CTE},
    pages AS (
        FROM responses WHERE starts_with(endpoint, '/country/all/indicator/') AND doc IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY pull_id, page_no ORDER BY response_id DESC) = 1)
SELECT pull_id, page_no, record_no, response_id, item ->> '$.country.id' AS country_code,
       item ->> '$.indicator.id' AS indicator_code, {whole("(item ->> '$.date')")} AS year,
       {parse_decimal("(item ->> '$.value')")} AS value
FROM (SELECT pull_id, page_no, response_id, generate_subscripts(items, 1) AS record_no,
             unnest(items) AS item FROM pages)
"""

STREAM_CLEAN_OBSERVATIONS = f"""
WITH {CATALOG_CTES}, {FEED_CTES}
SELECT feed.record_id, {KEY}, value, region, income_level,
       CASE WHEN country_code IS NULL OR indicator_code IS NULL THEN 'missing_code'
            WHEN iso2 IS NULL THEN 'unknown_country' WHEN year IS NULL THEN 'bad_year'
            WHEN value IS NULL THEN 'bad_value' ELSE 'ok' END AS status
FROM feed LEFT JOIN catalog ON iso2 = country_code
"""

STREAM_LATEST_VALUES = (
    f"WITH {FEED_CTES} SELECT {KEY}, value, fetched_at, record_id FROM newest"
)

STREAM_GDP_PER_CAPITA = f"""
WITH {FEED_CTES}
SELECT country_code, year, g.value AS gdp, p.value AS population,
       {ratio("g.value", "p.value")} AS gdp_per_capita
FROM (FROM newest WHERE indicator_code = {GDP}) g
FULL JOIN (FROM newest WHERE indicator_code = {POP}) p USING (country_code, year)
"""

STREAM_QUALITY_DAILY = f"""
WITH {FEED_CTES}
SELECT fetched_at::DATE AS fetch_day, count(*) AS records, sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (country_code IS NULL) AS missing_country,
       count(*) FILTER (year IS NULL OR year NOT BETWEEN 2000 AND 2024) AS year_out_of_range,
       count(*) FILTER (value IS NULL) AS missing_value,
       count(*) FILTER (value < 0) AS negative_value
FROM feed JOIN (SELECT record_id, count(*) AS copies FROM observation_feed GROUP BY ALL)
    USING (record_id)
GROUP BY ALL
"""

STREAM_REVISION_ALERTS = f"""
WITH {FEED_CTES}, {FINITE_CTE}
SELECT record_id, {KEY}, v.value, s.value AS stored_value,
       {percent_change("s.value", "v.value")} AS revision_pct
FROM valid v JOIN finite s USING ({KEY}) WHERE abs(v.value - s.value) > 0.1 * abs(s.value)
"""

STREAM_REGION_SHARES = f"""
WITH {CATALOG_CTES}, {FEED_CTES}
SELECT year, region, count(*) AS countries, sum(value) AS population,
       CASE WHEN sum(sum(value)) OVER years > 0
            THEN sum(value) / sum(sum(value)) OVER years * 100 END AS share_pct,
       first(country_code ORDER BY value DESC, country_code) AS leader_code
FROM newest JOIN catalog ON iso2 = country_code WHERE indicator_code = {POP}
GROUP BY year, region WINDOW years AS (PARTITION BY year)
"""
