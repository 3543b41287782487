"""Streaming jobs that update values and aggregates as the observation feed delivers revisions.

The latest version of an observation is determined by *fetch* time, not arrival order. Any year can
be revised at any time, so there is no watermark: state grows with the number of distinct
observation keys, not with the number of records.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelbook.functions.numeric import percent_of, ratio
from panelbook.functions.panel import is_indicator
from panelbook.indicators import GDP, POPULATION
from panelbook.operators.catalog import attach_catalog
from panelbook.operators.revisions import (
    RELEASE_ORDER,
    get_latest_observations,
    get_valid_observations,
)
from panelbook.schemas import COUNTRY_YEAR_KEY, OBSERVATION_KEY
from panelbook.streaming.buckets import BUCKET_COLUMN, NUM_BUCKETS, BucketedTable
from panelbook.streaming.job import StreamJob
from panelbook.streaming.tables import UpsertTable

_LATEST_VALUES_SCHEMA = """
    country_code string, indicator_code string, year bigint, value double,
    fetched_at timestamp_ntz, record_id bigint"""
_GDP_PER_CAPITA_SCHEMA = "country_code string, year bigint, gdp double, population double, gdp_per_capita double"
_PARTIAL_TOTALS_SCHEMA = f"""
    {BUCKET_COLUMN} int, catalog bigint, totals array<struct<
        year: bigint, region: string, countries: bigint, population: double,
        leader: struct<rank: double, country_code: string>>>"""
_REGION_SHARES_SCHEMA = """
    year bigint, region string, countries bigint, population double, share_pct double,
    leader_code string"""


def _select_observation_versions(feed_df: DataFrame) -> DataFrame:
    return get_valid_observations(feed_df).select(
        *OBSERVATION_KEY, "value", *RELEASE_ORDER
    )


class LatestValues(StreamJob):
    """Upserts the latest value per country, indicator and year. Its table is its only state."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(output)
        self._figures = UpsertTable(
            spark,
            f"{output}/latest_values",
            _LATEST_VALUES_SCHEMA,
            OBSERVATION_KEY,
            RELEASE_ORDER,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return _select_observation_versions(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._figures.write(get_latest_observations(batch_df), batch_id)

    def read(self) -> DataFrame:
        """Return the latest value for each observation key."""
        return self._figures.read()


class GdpPerCapita(StreamJob):
    """Maintains GDP per capita, regardless of the delay between GDP and population records."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(output)
        self._ratios = UpsertTable(
            spark, f"{output}/gdp_per_capita", _GDP_PER_CAPITA_SCHEMA, COUNTRY_YEAR_KEY
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        def get_latest_value(indicator: str) -> Column:
            return F.max_by(
                "value", F.when(is_indicator(indicator), F.struct(*RELEASE_ORDER))
            )

        return (
            _select_observation_versions(stream_df)
            .filter(is_indicator(GDP, POPULATION))
            .groupBy(*COUNTRY_YEAR_KEY)
            .agg(
                get_latest_value(GDP).alias("gdp"),
                get_latest_value(POPULATION).alias("population"),
            )
            .withColumn("gdp_per_capita", ratio(F.col("gdp"), F.col("population")))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._ratios.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current GDP, population and GDP per capita for each country and year."""
        return self._ratios.read()


class RegionShares(StreamJob):
    """Maintains each region's population, population share and most populous country per year.

    A downward revision can change the top country, which a running aggregate cannot retract. The
    latest values are therefore bucketed by key, with partial aggregates per bucket, and each batch
    recomputes only the affected buckets. After a restart with a different catalog, the first batch
    recomputes all of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        catalog_df: DataFrame,
        buckets: int = NUM_BUCKETS,
    ):
        super().__init__(output)
        self._catalog = catalog_df
        self._figures = BucketedTable(
            spark,
            f"{output}/population",
            _LATEST_VALUES_SCHEMA,
            OBSERVATION_KEY,
            buckets,
        )
        self._partials = UpsertTable(
            spark, f"{output}/bucket_totals", _PARTIAL_TOTALS_SCHEMA, [BUCKET_COLUMN]
        )
        self._totals = UpsertTable(
            spark, f"{output}/region_totals", _REGION_SHARES_SCHEMA, ["year", "region"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return _select_observation_versions(stream_df).filter(is_indicator(POPULATION))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of population values, then update the bucket and regional totals."""
        stale_df = self._partials.read(before=batch_id).filter(
            F.col("catalog") != self._catalog_digest
        )
        affected_buckets = self._figures.buckets_of(batch_df) | set(
            stale_df.agg(F.collect_set(BUCKET_COLUMN)).first()[0]
        )
        existing_df = self._figures.read(affected_buckets, batch_id - 1)
        self._figures.write(
            get_latest_observations(existing_df.unionByName(batch_df)), batch_id
        )

        population_df = self._figures.read(affected_buckets, batch_id).select(
            "*", self._figures.bucket()
        )
        bucket_totals_df = _aggregate_bucket_totals(
            attach_catalog(population_df, self._catalog, "left")
        )
        self._partials.write(
            bucket_totals_df.withColumn("catalog", self._catalog_digest), batch_id
        )

        partials_df = self._partials.read(before=batch_id + 1).select(
            F.inline("totals")
        )
        # Include existing regions so that any left empty by a catalog change are reset to zero.
        existing_regions_df = self.read(before=batch_id).select(
            "year", "region", F.lit(0).alias("countries")
        )
        partials_df = partials_df.unionByName(
            existing_regions_df, allowMissingColumns=True
        )
        self._totals.write(_aggregate_regional_totals(partials_df), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current totals for each year and region."""
        return self._totals.read(before).filter(F.col("countries") > 0)

    @cached_property
    def _catalog_digest(self) -> Column:
        digest = self._catalog.agg(F.bit_xor(F.xxhash64("iso2", "region"))).first()[0]
        return F.lit(digest or 0).cast("bigint")


def _aggregate_bucket_totals(population_df: DataFrame) -> DataFrame:
    """Aggregate each bucket's ``totals`` by year and region, excluding countries with no region."""
    value = F.col("value")
    aggregated_df = population_df.groupBy(BUCKET_COLUMN, "year", "region").agg(
        F.count(value).alias("countries"),
        F.sum(value).alias("population"),
        F.min(F.struct((-value).alias("rank"), "country_code")).alias("leader"),
    )
    region_totals = F.when(
        F.col("region").isNotNull(),
        F.struct(*aggregated_df.drop(BUCKET_COLUMN).columns),
    )
    return aggregated_df.groupBy(BUCKET_COLUMN).agg(
        F.collect_list(region_totals).alias("totals")
    )


def _aggregate_regional_totals(partials_df: DataFrame) -> DataFrame:
    regions_df = partials_df.groupBy("year", "region").agg(
        F.sum("countries").alias("countries"),
        F.sum("population").alias("population"),
        F.min("leader")["country_code"].alias("leader_code"),
    )
    total = F.sum("population").over(Window.partitionBy("year"))
    share = F.when(total > 0, percent_of(F.col("population"), total))
    return regions_df.withColumn("share_pct", share)
