"""DuckDB SQL equivalents of the queries in :mod:`panelbook.queries.ingest`."""

from panelbook.queries.inputs_sql import (
    CATALOG_CTES,
    JSON_DOCUMENT,
    FEED_CTES,
    RECORDED_RESPONSES_CTES,
    JSON_ITEMS,
    KEY,
    LANDED_CTES,
    PAGES_CTES,
    PAGES_NEEDED,
    parse_decimal,
    percent_change,
)


def _page_outcomes(responses: str) -> str:
    """Build a subquery for the outcomes of each pull's required pages, through its first failure.

    Assumes at most one response per page.
    """
    return f"""(
    WITH docs AS (SELECT * EXCLUDE (endpoint), {JSON_DOCUMENT} AS doc FROM {responses}),
    asked AS (
        SELECT pull_id, source_id, endpoint,
               unnest(generate_series(1, least({PAGES_NEEDED}, count(*) + 1)))::INTEGER AS page
        FROM configured LEFT JOIN docs USING (pull_id) GROUP BY pull_id, source_id, endpoint)
    SELECT a.pull_id, source_id, endpoint, page AS page_no, http_status,
           CASE WHEN doc IS NOT NULL THEN 'ok' WHEN http_status IS NULL THEN 'no_answer'
                WHEN http_status <> 200 THEN 'error_status' ELSE 'invalid_json' END AS outcome,
           strlen(body) AS body_bytes,
           CASE WHEN doc IS NOT NULL THEN coalesce(len({JSON_ITEMS}), 0) END AS records
    FROM asked a LEFT JOIN docs d ON a.pull_id = d.pull_id AND page = d.page_no
    QUALIFY page <= coalesce(min(page) FILTER (doc IS NULL) OVER (PARTITION BY a.pull_id), page))"""


_FIRST_RUN_CTES = (
    f"{RECORDED_RESPONSES_CTES}, first_run AS {_page_outcomes('heard WHERE is_first')}"
)

LIVE_SERVICE_FETCH = f"WITH {_FIRST_RUN_CTES} SELECT * EXCLUDE (pull_id) FROM first_run"

FETCH_RESUME = f"""
WITH {_FIRST_RUN_CTES},
    breaks AS (SELECT pull_id, page_no AS failed_page FROM first_run WHERE outcome <> 'ok'),
    counting AS (
        FROM heard LEFT JOIN breaks USING (pull_id)
        WHERE CASE WHEN page_no >= failed_page THEN is_last ELSE is_first END)
SELECT source_id, endpoint, page_no, CASE WHEN page_no >= failed_page THEN 2 ELSE 1 END AS run_no,
       http_status, outcome, body_bytes, records
FROM {_page_outcomes("counting")} LEFT JOIN breaks USING (pull_id)
"""

PULL_AUDIT = f"""
WITH {PAGES_CTES},
    counts AS (
        SELECT pull_id, pages_needed,
               count(*) FILTER (page_no BETWEEN 1 AND pages_needed) AS landed,
               count(*) - landed AS pages_ignored,
               coalesce(list(page_no) FILTER (
                   page_no BETWEEN 1 AND pages_needed AND doc IS NOT NULL), []) AS good
        FROM pages JOIN pulls USING (pull_id) GROUP BY pull_id, pages_needed)
SELECT pull_id, endpoint, responses, pages_needed, pages_needed - landed AS pages_missing,
       landed - len(good) AS pages_failed, pages_ignored,
       list_min([page FOR page IN range(1, len(good) + 2)
                 IF page <= pages_needed AND NOT list_contains(good, page)]) AS resume_page,
       CASE WHEN len(good) < pages_needed THEN 'aborted'
            WHEN pull_id IN (SELECT pull_id FROM records) THEN 'complete' ELSE 'empty' END AS status
FROM counts JOIN (SELECT pull_id, arg_min(endpoint, response_id) AS endpoint, count(*) AS responses
                  FROM api_pages GROUP BY ALL) USING (pull_id)
"""

PAGED_SOURCE_SCAN = f"""
WITH {PAGES_CTES}
SELECT pull_id, page_no, record_no, endpoint,
       coalesce(item ->> '$.iso2Code', item ->> '$.country.id') AS country_code,
       item ->> '$.indicator.id' AS indicator_code, item ->> '$.date' AS year
FROM records
"""

INGEST_COUNTRY_CATALOG = f"WITH {LANDED_CTES} FROM landed_catalog"

# Engines format JSON numbers differently, so the raw string is kept only for non-numeric values.
LANDED_OBSERVATIONS = f"""
WITH {LANDED_CTES}
SELECT * REPLACE (CASE WHEN value_number IS NULL THEN value END AS value)
FROM (SELECT * EXCLUDE (row_no), {parse_decimal("value")} AS value_number FROM landed_raw)
"""

ENRICH_OBSERVATIONS = f"""
WITH {CATALOG_CTES}
SELECT o.record_id, iso2 AS country_code, o.country.value AS country_name, region, income_level,
       is_sovereign, o.indicator.id AS indicator_code, o.indicator.value AS indicator_name,
       o.date AS year, o.value
FROM observation_feed o JOIN catalog ON iso2 = o.country.id
"""

ENRICH_AS_OF = f"""
WITH {CATALOG_CTES}, {FEED_CTES}
SELECT f.record_id, f.fetched_at, country_code, l.record_id AS catalog_record_id, region,
       income_level
FROM feed f LEFT JOIN listings l ON iso2 = country_code AND l.fetched_at <= f.fetched_at
QUALIFY row_number() OVER (
    PARTITION BY f.record_id ORDER BY l.fetched_at DESC, l.record_id DESC) = 1
"""

CATALOG_HISTORY = f"""
WITH {CATALOG_CTES},
    fetches AS (
        FROM listings
        QUALIFY row_number() OVER (PARTITION BY iso2, fetched_at ORDER BY record_id DESC) = 1),
    changes AS (
        FROM fetches QUALIFY [region, income_level] IS DISTINCT FROM
            lag([region, income_level]) OVER (PARTITION BY iso2 ORDER BY fetched_at))
SELECT iso2, row_number() OVER periods AS version, region, income_level, fetched_at AS valid_from,
       lead(fetched_at) OVER periods AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW periods AS (PARTITION BY iso2 ORDER BY fetched_at)
"""

REVISION_HISTORY = f"""
WITH {FEED_CTES},
    releases AS (
        SELECT *, row_number() OVER figure AS place, value <> lag(value) OVER figure AS revised
        FROM valid WINDOW figure AS (PARTITION BY {KEY} ORDER BY fetched_at, record_id))
SELECT {KEY}, count(*) AS versions, count(*) FILTER (revised) AS revisions,
       arg_min(value, place) AS initial_value, arg_max(value, place) AS latest_value,
       max(fetched_at) FILTER (revised) AS last_revised_at,
       {percent_change("initial_value", "latest_value")} AS revision_pct
FROM releases GROUP BY {KEY}
"""

FIGURE_VINTAGES = f"""
WITH {FEED_CTES},
    quarters AS (
        SELECT unnest(generate_series(
            date_trunc('quarter', min(fetched_at)), max(fetched_at), INTERVAL 3 MONTH)) AS start
        FROM valid)
SELECT {KEY}, start::DATE AS quarter, value, record_id
FROM valid JOIN quarters ON fetched_at < start + INTERVAL 3 MONTH
QUALIFY row_number() OVER (PARTITION BY {KEY}, start ORDER BY fetched_at DESC, record_id DESC) = 1
"""
