"""Explicit schemas for all inputs. The library never uses schema inference."""

OBSERVATION_KEY = ("country_code", "indicator_code", "year")
SERIES_KEY = ("country_code", "indicator_code")
COUNTRY_YEAR_KEY = ("country_code", "year")
COUNTRY_ATTRIBUTES = ("country_name", "country_name_de", "region", "income_level")

RAW_COLUMNS = (
    "country_code",
    "country_name",
    "region",
    "income_level",
    "is_sovereign",
    "indicator_code",
    "indicator_name",
    "year",
    "value",
)
PANEL_COLUMNS = (
    "country_code",
    *COUNTRY_ATTRIBUTES,
    "indicator_code",
    "indicator_name",
    "year",
    "value",
)

# Panels are ordered by ``row_no``. Rows appended by a job all use this sentinel, so they sort
# after every fetched row without a global renumbering.
APPENDED_ROW_NO = 2**63 - 1

# API payloads. Leaf fields are strings so that malformed values reach the cleaning step.
_ID_VALUE_STRUCT = "struct<id: string, value: string>"
COUNTRY_RECORD = f"""
    id string, iso2Code string, name string, region {_ID_VALUE_STRUCT}, incomeLevel {_ID_VALUE_STRUCT},
    capitalCity string, latitude string, longitude string"""
OBSERVATION_RECORD = f"country {_ID_VALUE_STRUCT}, indicator {_ID_VALUE_STRUCT}, date string, value string"

RESPONSES = """
    response_id bigint, pull_id bigint, endpoint string, page_no int, fetched_at timestamp_ntz,
    http_status int, body string"""
LANDING = f"{RESPONSES}, source_id bigint, resumed boolean"
RECORDED_RESPONSES = """
    answer_id bigint, source_id bigint, endpoint string, date_range string, per_page int,
    page_no int, delay_ms int, http_status int, body string"""
COUNTRY_FEED = f"""
    record_id bigint, fetched_at timestamp_ntz, id string, iso2code string, name string,
    region {_ID_VALUE_STRUCT}, incomelevel {_ID_VALUE_STRUCT}, capitalcity string, latitude string, longitude string"""
OBSERVATION_FEED = f"record_id bigint, fetched_at timestamp_ntz, {OBSERVATION_RECORD}"

CATALOG = """
    iso2 string, iso3 string, name string, region string, income_level string,
    is_sovereign boolean"""
RAW_SNAPSHOT = """
    country_code string, country_name string, region string, income_level string,
    is_sovereign boolean, indicator_code string, indicator_name string, year string, value string"""
PROCESSED_SNAPSHOT = """
    country_code string, country_name string, country_name_de string, region string,
    income_level string, indicator_code string, indicator_name string, year bigint, value double"""
EXPORT = f"{PROCESSED_SNAPSHOT}, region_de string, income_level_de string"
RAW_PANEL = f"row_no bigint, {RAW_SNAPSHOT}"
PANEL = f"row_no bigint, {PROCESSED_SNAPSHOT}"
SNAPSHOT_LINES = "line_no bigint, file_name string, line string"

STAR_COUNTRIES = """
    id bigint, iso2 string, iso3 string, name string, region string, income_level string"""
STAR_INDICATORS = "id bigint, code string, name string"
STAR_FACTS = "country_id bigint, indicator_id bigint, year bigint, value double"

TERRITORY_NAMES = "country_code string, name_de string"
LABELS = "term string, kind string, label_de string"
SELECTIONS = """
    selection_id bigint, indicator_code string, year_from bigint, year_to bigint,
    regions array<string>, incomes array<string>, countries array<string>"""
