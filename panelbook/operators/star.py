"""The star schema: two dimension tables with surrogate keys, and a fact table."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbook.functions.numeric import nan_to_null
from panelbook.operators.descriptions import descriptions
from panelbook.operators.joins import lookup, with_group_aggregates
from panelbook.operators.ordering import number_rows
from panelbook.operators.picking import first_per_key
from panelbook.scratch import stage
from panelbook.session import run_concurrently

FACT_KEY = ("country_id", "indicator_id", "year")
_VIOLATION_KEY = {"code": "string", **dict.fromkeys(FACT_KEY, "bigint")}


class StarSchema(NamedTuple):
    """The three tables of a star schema."""

    countries: DataFrame
    indicators: DataFrame
    facts: DataFrame


@dataclass(frozen=True)
class Dimension:
    """The column mapping between a panel and a dimension table."""

    name: str
    panel_code: str
    code: str
    attributes: Mapping[str, str]

    @property
    def foreign_key(self) -> str:
        """The fact table column that references this dimension."""
        return f"{self.name}_id"

    @property
    def columns(self) -> dict[str, str]:
        """The mapping from panel column names to dimension column names."""
        return {self.panel_code: self.code, **self.attributes}

    def members(self, panel: DataFrame) -> DataFrame:
        """Return distinct code and attribute combinations, with ``first_row_no`` and ``row_count``."""
        distinct_df = descriptions(panel, self.panel_code, list(self.attributes))
        return distinct_df.withColumnsRenamed(self.columns)

    def keys(self, table: DataFrame) -> DataFrame:
        """Return the surrogate key for each code, using the lowest id if the code is duplicated."""
        code = F.col(self.code).alias(self.panel_code)
        return table.groupBy(code).agg(F.min("id").alias(self.foreign_key))

    def as_panel_columns(self, table: DataFrame) -> DataFrame:
        """Return the dimension table with panel column names and ``id`` renamed to the foreign key."""
        panel_columns = [
            F.col(dim_column).alias(name) for name, dim_column in self.columns.items()
        ]
        return table.select(F.col("id").alias(self.foreign_key), *panel_columns)


COUNTRY_DIMENSION = Dimension(
    name="country",
    panel_code="country_code",
    code="iso2",
    attributes={
        "country_name_de": "name",
        "region": "region",
        "income_level": "income_level",
    },
)
INDICATOR_DIMENSION = Dimension(
    name="indicator",
    panel_code="indicator_code",
    code="code",
    attributes={"indicator_name": "name"},
)


def _dimension_tables(star: StarSchema) -> list[tuple[Dimension, DataFrame]]:
    return [(COUNTRY_DIMENSION, star.countries), (INDICATOR_DIMENSION, star.indicators)]


def _assign_surrogate_keys(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    columns = list(dimension.columns.values())
    return number_rows(members_df, ["first_row_no", *columns], "id").select(
        "id", *columns
    )


def build_dimension(panel: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension table with consecutive ids from 1, in order of first appearance."""
    return _assign_surrogate_keys(dimension.members(panel), dimension)


def resolve_keys(
    panel: DataFrame, countries_df: DataFrame, indicators_df: DataFrame
) -> DataFrame:
    """Convert panel rows to facts by replacing both codes with surrogate keys. NaN becomes null."""
    facts = lookup(
        panel, COUNTRY_DIMENSION.keys(countries_df), [COUNTRY_DIMENSION.panel_code]
    )
    facts = lookup(
        facts, INDICATOR_DIMENSION.keys(indicators_df), [INDICATOR_DIMENSION.panel_code]
    )
    return facts.select(*FACT_KEY, nan_to_null(F.col("value")).alias("value"))


def build_star(panel: DataFrame, catalog: DataFrame | None = None) -> StarSchema:
    """Normalize a panel into a star schema. ``iso3`` is populated if a ``catalog`` is given."""
    countries_df, indicators_df = run_concurrently(
        panel.sparkSession,
        lambda: stage(build_dimension(panel, COUNTRY_DIMENSION), "countries"),
        lambda: stage(build_dimension(panel, INDICATOR_DIMENSION), "indicators"),
    )
    facts = resolve_keys(panel, countries_df, indicators_df)
    if catalog is None:
        countries_df = countries_df.withColumn("iso3", F.lit(None).cast("string"))
    else:
        countries_df = lookup(
            countries_df, catalog.select("iso2", "iso3"), ["iso2"], "left"
        )
    countries_df = countries_df.select(
        "id", "iso2", "iso3", *COUNTRY_DIMENSION.attributes.values()
    )
    return StarSchema(countries_df, indicators_df, facts)


def to_panel(star: StarSchema) -> DataFrame:
    """Denormalize a star schema into a panel. Facts with no matching dimension row are dropped."""
    df = star.facts
    for dimension, table in _dimension_tables(star):
        df = lookup(df, dimension.as_panel_columns(table), [dimension.foreign_key])
    return df.select(
        *COUNTRY_DIMENSION.columns, *INDICATOR_DIMENSION.columns, "year", "value"
    )


def join_dimension_codes(star: StarSchema) -> DataFrame:
    """Left join the country and indicator codes to the facts. Codes are null for unmatched ids."""
    df = star.facts
    for dimension, table in _dimension_tables(star):
        join_key = dimension.foreign_key
        codes_df = dimension.as_panel_columns(table).select(
            join_key, dimension.panel_code
        )
        df = lookup(df, codes_df, [join_key], "left")
    return df


def find_attribute_conflicts(panel: DataFrame) -> DataFrame:
    """Return all variants of codes with conflicting attributes, which would fail a star schema load."""
    attributes = list(COUNTRY_DIMENSION.attributes.values())

    def build_struct(dimension: Dimension) -> Column:
        fields = {
            "dimension": F.lit(dimension.name),
            "code": F.col(dimension.panel_code),
            **dict.fromkeys(attributes, F.lit(None)),
            **{
                dim_column: F.col(name)
                for name, dim_column in dimension.attributes.items()
            },
        }
        return F.struct(*[field.alias(name) for name, field in fields.items()])

    unpivoted_df = panel.select(
        "row_no",
        F.inline(
            F.array(build_struct(COUNTRY_DIMENSION), build_struct(INDICATOR_DIMENSION))
        ),
    )
    members_df = stage(
        descriptions(unpivoted_df, "code", ["dimension", *attributes]), "members"
    )
    variant_counts_df = with_group_aggregates(
        members_df, ["dimension", "code"], variants=F.count("*")
    )
    return variant_counts_df.filter(F.col("variants") > 1).select(
        "dimension", "code", "first_row_no", *attributes, "row_count", "variants"
    )


def _violation_struct(violation_type: str, *key_columns: str) -> Column:
    """Build a struct of the violation type and key, padded with nulls to a common schema."""
    fields = [
        (
            F.col(column)
            if column in key_columns
            else F.lit(None).cast(data_type).alias(column)
        )
        for column, data_type in _VIOLATION_KEY.items()
    ]
    return F.struct(F.lit(violation_type).alias("violation"), *fields)


def find_duplicate_codes(star: StarSchema) -> DataFrame:
    """Return the codes that occur more than once in their dimension table."""
    code_dfs = [
        table.select(F.col(dimension.code).alias("code"))
        .dropna()
        .select(_violation_struct(f"duplicate_{dimension.name}", "code").alias("found"))
        for dimension, table in _dimension_tables(star)
    ]
    code_counts_df = (
        reduce(DataFrame.union, code_dfs)
        .groupBy("found")
        .agg(F.count("*").alias("row_count"))
    )
    return code_counts_df.filter(F.col("row_count") > 1).select("found.*", "row_count")


def fact_violations(star: StarSchema) -> DataFrame:
    """Find duplicate fact keys and orphaned foreign keys in one pass over the fact table."""
    key_counts_df = star.facts.groupBy(*FACT_KEY).agg(F.count("*").alias("row_count"))
    return _find_key_violations(key_counts_df, star)


def has_fact_violations(star: StarSchema) -> bool:
    """Return whether :func:`fact_violations` would find any, shuffling about one row per series.

    Years are grouped into buckets of 64 and encoded as a bitmask. A bucket with more facts than set
    bits contains a duplicate key.
    """
    year_bit = F.expr("shiftleft(1L, int(year & 63))")
    by_year_bucket = star.facts.groupBy(
        "country_id", "indicator_id", F.shiftright("year", 6).alias("span")
    )
    duplicate_count = F.count("*") - F.bit_count(F.bit_or(year_bit))
    key_counts_df = by_year_bucket.agg(
        (duplicate_count + 1).alias("row_count")
    ).withColumnRenamed("span", "year")
    return not _find_key_violations(key_counts_df, star).isEmpty()


def _find_key_violations(key_counts_df: DataFrame, star: StarSchema) -> DataFrame:
    is_duplicate = reduce(and_, map(F.isnotnull, FACT_KEY), F.col("row_count") > 1)
    violations = [F.when(is_duplicate, _violation_struct("duplicate_fact", *FACT_KEY))]
    for dimension, table in _dimension_tables(star):
        join_key = dimension.foreign_key
        members_df = table.select(
            F.col("id").alias(join_key), F.lit(True).alias(dimension.name)
        )
        key_counts_df = lookup(key_counts_df, members_df, [join_key], "left")
        is_orphaned = F.col(join_key).isNotNull() & F.col(dimension.name).isNull()
        violations.append(
            F.when(
                is_orphaned, _violation_struct(f"unknown_{dimension.name}", join_key)
            )
        )
    return (
        key_counts_df.select(
            F.explode(F.array(*violations)).alias("found"), "row_count"
        )
        .filter(F.col("found").isNotNull())
        .groupBy("found")
        .agg(F.sum("row_count").alias("row_count"))
        .select("found.*", "row_count")
    )


def find_constraint_violations(star: StarSchema) -> DataFrame:
    """Return one row per violated constraint and key. As in SQL, nulls are not violations."""
    return find_duplicate_codes(star).unionByName(fact_violations(star))


def _append_new_members(
    dimension: Dimension, table: DataFrame, facts: DataFrame, panel: DataFrame
) -> DataFrame:
    """Append new codes to a dimension table.

    New ids start above every id in the dimension and fact tables, so orphaned facts cannot
    accidentally match a new member.
    """
    members_df = first_per_key(
        dimension.members(panel), [dimension.code], ["first_row_no"]
    )
    unmatched_df = members_df.join(
        table.select(dimension.code).distinct(), dimension.code, "left_anti"
    )
    used_ids_df = table.select("id").union(facts.select(dimension.foreign_key))
    max_id = used_ids_df.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    new_members_df = _assign_surrogate_keys(unmatched_df, dimension).withColumn(
        "id", F.col("id") + max_id
    )
    return stage(
        table.unionByName(new_members_df, allowMissingColumns=True), dimension.name
    )


def merge_into_star(star: StarSchema, panel: DataFrame) -> StarSchema:
    """Upsert a clean panel into an existing star schema, preserving its surrogate keys.

    The resulting facts have an ``action`` column: ``inserted``, ``replaced`` or ``kept``.
    """
    countries_df, indicators_df = run_concurrently(
        panel.sparkSession,
        *[
            partial(_append_new_members, dimension, table, star.facts, panel)
            for dimension, table in _dimension_tables(star)
        ],
    )
    incoming_df = resolve_keys(panel, countries_df, indicators_df)
    existing_keys_df = (
        star.facts.select(*FACT_KEY).distinct().withColumn("action", F.lit("replaced"))
    )
    upserted_df = incoming_df.join(existing_keys_df, list(FACT_KEY), "left").fillna(
        {"action": "inserted"}
    )
    unchanged_df = lookup(
        star.facts, incoming_df.select(*FACT_KEY), FACT_KEY, "left_anti"
    )
    return StarSchema(
        countries_df,
        indicators_df,
        upserted_df.unionByName(unchanged_df.withColumn("action", F.lit("kept"))),
    )
