"""Generate a folder of small synthetic test tables with a high proportion of edge-case rows."""

import csv
import io
import math
import random
from collections.abc import Mapping, Sequence
from itertools import product
from pathlib import Path

from panelbook.indicators import GDP, GDP_PER_CAPITA, POPULATION, UNEMPLOYMENT
from panelbook.schemas import PANEL_COLUMNS
from panelbook.sources.pages import CATALOG_ENDPOINT, INDICATOR_ENDPOINT
from panelbook.sources.tables import TABLE_SCHEMAS, table_path
from tests.builders import (
    answer,
    body,
    country,
    figure,
    country_feed_record,
    observation,
    observation_feed_record,
    response,
    write_parquet,
)

COUNTRY_CODES = [
    "NA",
    "na",
    " NA",
    "Ä1",
    "#1",
    "A,B",
    "𝒳",
    "ｚ",
    *(f"C{i}" for i in range(18)),
]
INDICATORS = [POPULATION, GDP, UNEMPLOYMENT, GDP_PER_CAPITA, "X/1 a=b"]
YEARS = [1999, 2018, 2019, 2020, 2023, 2024]
NAMES = [
    "Zed",
    "Äpfel",
    "lower",
    ' "Quoted", wide ',
    "back\\slash\\",
    "Two\nlines",
    '"',
    "",
    None,
]
REGIONS = ["North", "North ", "Norden", "South", "*", "Ödland", "", None]
INCOME_LEVELS = [
    "High income",
    "Low income",
    "Lower middle income",
    "Not classified",
    "",
    None,
]
BLANKS = ["x", "x", "x", "x", " x", "", " ", "\t", "  ", None]
EDGE_CASE_NUMBERS = [0.0, 0.0, 5.0, 5.0, -3.5, 125_000.0, 2.675e6, math.nan, None]
INFINITIES = [math.inf, -math.inf]
EDGE_CASE_VALUES = [
    "0",
    " 7 ",
    "+.5e1",
    "5.",
    "-2E3",
    "1e999",
    "inf",
    "NaN",
    "12d",
    "0x1p3",
    "1,234.5",
]
EDGE_CASE_VALUES += ["1_0", "\t4", "4\n", "٤", ".", "e5", "", None]
EDGE_CASE_YEARS = [
    "2020.0",
    " 2020",
    "+2019",
    "2.02e3",
    "02018",
    "2020.5",
    "2020Q1",
    "1e30",
    "",
    None,
]
NON_PAGE_BODIES = [
    "{}",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"pages": 3}]',
    '[1, "[{}]"]',
    "[{}, {}]",
]
EDGE_CASE_PAGE_BODIES = [
    '[{"a": {"b": 1}}, [null]]',
    ' [ {"a": "}, [\\""} , [ {"date": 2020.0} ] , 3 ]',
]
INVALID_JSON_BODIES = ["", "[1,", "[1] 2", "['a', []]", "[NaN, []]", "<html>", None]
PAGE_COUNTS = [1, 2, 2.0, "2", 3, 0, -1, None, "many", 2.5, 10**12]


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(
        self, default: object, alternatives: Sequence, alternative_prob: float = 0.15
    ) -> object:
        return (
            self.pick(alternatives)
            if self.random.random() < alternative_prob
            else default
        )

    def ids(self, rows: list[dict], id_column: str) -> list[dict]:
        """Add a unique random 64-bit ID to each row, independent of row order."""
        return [
            {**row, id_column: self.random.randrange(-(2**62), 2**62)} for row in rows
        ]

    def number(self, indicator: str = GDP) -> float | None:
        edge_cases = (
            EDGE_CASE_NUMBERS
            if indicator == POPULATION
            else EDGE_CASE_NUMBERS + INFINITIES
        )
        return self.mostly(
            round(self.random.lognormvariate(15, 2), 2), edge_cases, 0.25
        )

    def delivered(self) -> tuple:
        return (
            self.mostly(self.pick(COUNTRY_CODES), ["??", None], 0.05),
            self.mostly(self.pick(INDICATORS), [POPULATION, None]),
            self.mostly(str(self.pick(YEARS)), EDGE_CASE_YEARS),
            self.mostly(str(self.number()), EDGE_CASE_VALUES),
        )

    def descriptions(self) -> dict[str, dict]:
        def generate_attributes() -> dict:
            return {
                "country_name": self.pick(NAMES),
                "country_name_de": self.pick(NAMES),
                "region": self.pick(REGIONS),
                "income_level": self.pick(INCOME_LEVELS),
            }

        return {code: generate_attributes() for code in [*COUNTRY_CODES, "??", None]}

    def described(self, observations: Sequence[tuple]) -> list[dict]:
        attributes_by_country = self.descriptions()
        variants = [
            *attributes_by_country.values(),
            {"indicator_name": None},
            {"indicator_name": ""},
        ]
        return [
            figure(*row, **self.mostly(attributes_by_country[row[0]], variants, 0.1))
            for row in observations
        ]

    def stored_panel(self) -> list[dict]:
        keys = [
            key
            for key in product(COUNTRY_CODES, INDICATORS, YEARS)
            if self.random.random() < 0.92
        ]
        return self.ids(
            self.described([(*key, self.number(key[1])) for key in keys]), "row_no"
        )

    def raw_panel(self) -> list[dict]:
        hot_key_rows = [
            ("NA", POPULATION, "2024", str(self.number())) for _ in range(300)
        ]
        rows = self.described([self.delivered() for _ in range(1500)] + hot_key_rows)
        flagged_rows = [
            {**row, "is_sovereign": self.pick([True, False, None])} for row in rows
        ]
        return self.ids(flagged_rows, "row_no")

    def observation_feed(self) -> list[dict]:
        hot_key_rows = [
            ("NA", GDP, "2020", self.pick(["1", "1.0", "2"])) for _ in range(300)
        ]
        observations = [self.delivered() for _ in range(700)] + hot_key_rows
        records = [
            observation_feed_record(0, self.random.randrange(20) / 2, *row)
            for row in observations
        ]
        null_overrides = [{"country": None}, {"indicator": None}]
        rows = self.ids(
            [row | self.mostly({}, null_overrides, 0.03) for row in records],
            "record_id",
        )
        return rows + self.random.choices(rows, k=100) + rows[:1] * 50

    def country(self) -> dict:
        record = country(
            self.mostly(self.pick(COUNTRY_CODES[:-2]), ["NA", "NA", "", None], 0.4),
            self.mostly("North", [*REGIONS, "Aggregates"], 0.6),
            self.mostly("High income", INCOME_LEVELS, 0.4),
            capitalCity=self.pick(BLANKS),
            latitude=self.pick(BLANKS),
        )
        return record | self.mostly(
            {}, [{"region": None}, {"incomeLevel": None}, {"name": None}]
        )

    def country_records(self) -> list[dict]:
        rows = [
            country_feed_record(0, self.random.randrange(1, 9), self.country())
            for _ in range(200)
        ]
        return self.ids(rows, "record_id")

    def api_pages(self) -> list[dict]:
        def generate_record() -> object:
            code, indicator, year, value = self.delivered()
            base_record = observation(code, indicator, self.mostly(year, YEARS), value)
            edge_cases = [
                None,
                5,
                [],
                {},
                base_record | {"country": "NA"},
                base_record | {"value": 12345678.25},
            ]
            return self.mostly(base_record, edge_cases, 0.05)

        rows = []
        for pull_id in range(2**40, 2**40 + 90):
            page_count = self.pick(PAGE_COUNTS)
            for page_no in [1, 2, 3, *self.random.choices(range(-1, 5), k=2)]:
                if pull_id % 5 == 0:
                    records = [self.country() for _ in range(10)]
                    row = response(pull_id, page_no, None, endpoint=CATALOG_ENDPOINT)
                else:
                    records = [generate_record() for _ in range(25)]
                    row = response(pull_id, page_no, None)
                payload = body(self.mostly(records, [None, []], 0.1), page_count)
                row["body"] = self.mostly(
                    payload,
                    NON_PAGE_BODIES + EDGE_CASE_PAGE_BODIES + INVALID_JSON_BODIES,
                    0.2,
                )
                row["http_status"] = self.mostly(200, [500, None], 0.05)
                rows += self.mostly([row], [[]], 0.1)
        return self.ids(rows, "response_id")

    def service_answers(self) -> list[dict]:
        edge_cases = [{"delay_ms": delay} for delay in (30_000, 30_001, None)]
        edge_cases += [
            {"per_page": 50},
            {"per_page": None},
            {"date_range": "2020:2024"},
        ]
        rows = []
        for page in self.api_pages():
            source_id, endpoint_index = divmod(page["pull_id"], 5)
            if endpoint_index:
                page["endpoint"] = INDICATOR_ENDPOINT + INDICATORS[endpoint_index - 1]
            rows.append(answer(source_id, page, **self.mostly({}, edge_cases, 0.1)))
        return self.ids(rows, "answer_id")

    def snapshot_lines(self) -> list[dict]:
        def generate_line(row: dict) -> str:
            fields = [row[name] for name in PANEL_COLUMNS[:-2]]
            fields += [
                self.mostly(row["year"], EDGE_CASE_YEARS),
                self.mostly(row["value"], EDGE_CASE_VALUES),
            ]
            buffer = io.StringIO()
            csv.writer(
                buffer, quoting=self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            ).writerow(fields)
            line = buffer.getvalue().removesuffix("\r\n")
            header = ",".join(PANEL_COLUMNS)
            malformed_lines = [
                "",
                line + ",",
                '"' + line,
                'x"' + line,
                line[:-12],
                header,
            ]
            return self.mostly(line, malformed_lines, 0.1)

        def get_file_name(row_index: int, row: dict) -> str:
            return f"part-{row_index % (2 if row['indicator_code'] == POPULATION else 4)}.csv"

        indexed_rows = enumerate(self.stored_panel())
        lines = [
            {"file_name": get_file_name(i, row), "line": generate_line(row)}
            for i, row in indexed_rows
        ]
        return self.ids(lines + lines[:20], "line_no")

    def star(self) -> dict[str, list]:
        country_rows = [
            (
                2**40 + i,
                code,
                None,
                self.pick(NAMES),
                self.pick(REGIONS),
                self.pick(INCOME_LEVELS),
            )
            for i, code in enumerate(["NA", None, None, *COUNTRY_CODES[:15]])
        ]
        indicator_codes = [POPULATION, GDP, GDP, None, "RETIRED"]
        fact_rows = [
            (
                self.mostly(self.pick(country_rows)[0], [2**41, -4, None], 0.1),
                self.mostly(
                    self.random.randrange(len(indicator_codes)), [77, None], 0.1
                ),
                self.mostly(self.pick(YEARS), [None], 0.05),
                self.number(),
            )
            for _ in range(900)
        ]
        return {
            "star_countries": country_rows,
            "star_indicators": [
                (id_, code, self.pick(NAMES))
                for id_, code in enumerate(indicator_codes)
            ],
            "star_facts": fact_rows,
        }

    def saved_selections(self) -> list[dict]:
        def sample_filter_values(options: Sequence) -> list | None:
            return self.pick(
                [None, None, [], [None], *[self.random.choices(options, k=6)] * 4]
            )

        rows = [
            {
                "indicator_code": self.mostly(self.pick(INDICATORS), ["UNKNOWN"], 0.05),
                "year_from": self.mostly(0, YEARS, 0.5),
                "year_to": self.mostly(2024, YEARS, 0.3),
                "regions": sample_filter_values([*REGIONS, "Nowhere"]),
                "incomes": sample_filter_values([*INCOME_LEVELS, "Hoch"]),
                "countries": sample_filter_values([*COUNTRY_CODES, None]),
            }
            for _ in range(60)
        ]
        return self.ids(rows, "selection_id")


def generate_tables(seed: int) -> dict[str, list]:
    """Return the generated rows for every table, keyed by table name."""
    generator = _TableGenerator(seed)
    return {
        "api_pages": generator.api_pages(),
        "country_records": generator.country_records(),
        "observation_feed": generator.observation_feed(),
        "raw_panel": generator.raw_panel(),
        "stored_panel": generator.stored_panel(),
        "snapshot_lines": generator.snapshot_lines(),
        "territory_names": [
            (code, generator.pick(NAMES[:-1])) for code in COUNTRY_CODES[::2]
        ],
        "display_labels": [
            ("North", "region", "Norden"),
            ("North", "income", "Not a region"),
            ("", "region", "Leer"),
            ("High income", "income", "Hoch"),
            (GDP, "indicator", "BIP"),
        ],
        "saved_selections": generator.saved_selections(),
        **generator.star(),
        "service_answers": generator.service_answers(),
    }


def write(folder: Path, tables: Mapping[str, list]) -> str:
    """Write every table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(Path(table_path(str(folder), name)), tables.get(name, []), schema)
    return str(folder)
