"""A star schema stored as three Parquet tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelbook import schemas
from panelbook.operators.star import (
    FACT_KEY,
    StarSchema,
    find_duplicate_codes,
    fact_violations,
    has_fact_violations,
)
from panelbook.session import run_concurrently
from panelbook.sources.tables import read_parquet_or_empty, write_table

log = logging.getLogger(__name__)

_SCHEMAS = {
    "countries": schemas.STAR_COUNTRIES,
    "indicators": schemas.STAR_INDICATORS,
    "facts": schemas.STAR_FACTS,
}
_LOGGED_VIOLATIONS = 3


class StarStore:
    """Stores the ``countries``, ``indicators`` and ``facts`` tables in one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> StarSchema:
        """Read the star schema. Its tables are empty before the first load."""
        tables = {
            name: read_parquet_or_empty(self.spark, f"{self.path}/{name}", schema)
            for name, schema in _SCHEMAS.items()
        }
        return StarSchema(**tables)

    def write(self, star: StarSchema) -> None:
        """Overwrite all tables without validation. ``star`` must not be read from this store."""
        tables = star._replace(facts=star.facts.select(*FACT_KEY, "value"))._asdict()
        run_concurrently(
            self.spark,
            *[
                partial(write_table, df, f"{self.path}/{name}")
                for name, df in tables.items()
            ],
        )

    def load(self, star: StarSchema) -> DataFrame:
        """Validate ``star`` and overwrite the tables, or log violations and write nothing.

        Returns the constraint violations, which are empty after a successful load. Dimension codes
        are checked first because that needs no fact table scan. Facts are validated by key only.
        """
        violations_df = find_duplicate_codes(star)
        sample_violations = violations_df.head(_LOGGED_VIOLATIONS)
        if not sample_violations and has_fact_violations(star):
            violations_df = fact_violations(star)
            sample_violations = violations_df.head(_LOGGED_VIOLATIONS)
        if sample_violations:
            log.warning(
                "Refused to load %s. First violations: %s", self.path, sample_violations
            )
            return violations_df
        self.write(star)
        return violations_df.limit(0)

    def register_views(self, prefix: str = "") -> None:
        """Register each table as a temporary view, with an optional name prefix."""
        for name, df in self.read()._asdict().items():
            df.createOrReplaceTempView(prefix + name)
