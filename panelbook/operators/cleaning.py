"""Cast, validate and deduplicate the raw panel to one row per country, indicator and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbook.functions.numeric import (
    is_finite,
    is_present,
    parse_decimal,
    parse_whole,
)
from panelbook.functions.panel import is_indicator
from panelbook.operators.grouping import aggregate_per_series
from panelbook.operators.joins import lookup
from panelbook.operators.picking import first_per_key
from panelbook.schemas import OBSERVATION_KEY


def with_columns_evaluated_once(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add columns like ``withColumns``, evaluating each expensive expression only once per row.

    Predicate pushdown inlines a plain projection into every downstream filter. Spark does not push
    filters through an outer generator, so routing the results through one prevents re-evaluation.
    """
    unchanged_columns = [name for name in df.columns if name not in expressions]
    new_columns = [name for name in expressions if name not in df.columns]
    results = F.struct(*[column.alias(name) for name, column in expressions.items()])
    return (
        df.select(*unchanged_columns, F.array(results).alias("_parsed"))
        .select(*unchanged_columns, F.inline_outer("_parsed"))
        .select(*df.columns, *new_columns)
    )


def cast_numeric_columns(raw_df: DataFrame) -> DataFrame:
    """Cast ``year`` and ``value`` from strings to numbers; unparseable strings become null."""
    return with_columns_evaluated_once(
        raw_df, year=parse_whole(F.col("year")), value=parse_decimal(F.col("value"))
    )


def cast_numeric_columns_keeping_text(raw_df: DataFrame) -> DataFrame:
    """Apply :func:`cast_numeric_columns`, keeping originals in ``year_text`` and ``value_text``."""
    text_columns = {"year_text": F.col("year"), "value_text": F.col("value")}
    return cast_numeric_columns(raw_df.withColumns(text_columns))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null key column or a null value."""
    return df.dropna(subset=[*OBSERVATION_KEY, "value"])


def deduplicate_valid_rows(typed_df: DataFrame) -> DataFrame:
    """Keep the first valid row per key, so an invalid row never displaces a later valid one."""
    return first_per_key(drop_incomplete(typed_df), OBSERVATION_KEY, ["row_no"])


def clean(raw_df: DataFrame) -> DataFrame:
    """Cast the raw panel's numeric columns and keep the first valid row per key."""
    return aggregate_per_series(
        raw_df, lambda df: deduplicate_valid_rows(cast_numeric_columns(df))
    )


def localize_names(df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Add ``country_name_de`` from one German name per code, falling back to ``country_name``."""
    joined_df = lookup(
        df, names_df.select("country_code", "name_de"), ["country_code"], "left"
    )
    localized_name = F.coalesce("name_de", "country_name")
    return joined_df.withColumn("country_name_de", localized_name).drop("name_de")


def with_display_name(df: DataFrame) -> DataFrame:
    """Add ``country_name_de`` as a copy of ``country_name`` if the column is missing."""
    if "country_name_de" in df.columns:
        return df
    return df.withColumn("country_name_de", F.col("country_name"))


def audit_dropped_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows :func:`clean` drops, with the reason and, for duplicates, the kept row."""
    invalid_reason = (
        F.when(F.col("country_code").isNull(), "missing_country")
        .when(F.col("indicator_code").isNull(), "missing_indicator")
        .when(F.col("year").isNull(), "bad_year")
        .when(F.col("value_text").isNull(), "missing_value")
        .when(F.col("value").isNull(), "bad_value")
    )
    typed_df = cast_numeric_columns_keeping_text(raw_df).withColumn(
        "fault", invalid_reason
    )
    is_valid = F.col("fault").isNull()
    duplicate_keys_df = (
        typed_df.filter(is_valid)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.min("row_no").alias("kept_row_no"),
            F.min_by("value", "row_no").alias("kept_value"),
            F.count("*").alias("rivals"),
        )
        .filter(F.col("rivals") > 1)
    )
    return (
        lookup(typed_df, duplicate_keys_df, OBSERVATION_KEY, "left")
        .filter(~is_valid | (F.col("row_no") > F.col("kept_row_no")))
        .select(
            "row_no",
            "country_code",
            "indicator_code",
            F.col("year_text").alias("year"),
            F.col("value_text").alias("value"),
            F.coalesce("fault", F.lit("duplicate")).alias("reason"),
            F.when(is_valid, F.col("kept_row_no")).alias("kept_row_no"),
            F.when(is_valid, F.col("value") != F.col("kept_value")).alias(
                "value_differs"
            ),
        )
    )


def filter_present_values(panel_df: DataFrame) -> DataFrame:
    """Keep the rows of a typed panel whose value is neither null nor NaN."""
    return panel_df.filter(is_present(F.col("value")))


def filter_finite_values(panel_df: DataFrame) -> DataFrame:
    """Keep the rows of a typed panel whose value is finite."""
    return panel_df.filter(is_finite(F.col("value")))


def get_indicator_values(panel_df: DataFrame, indicator: str) -> DataFrame:
    """Return the finite values of one indicator, for models that collect each country's series.

    Duplicate keys keep their first row, so a collected series has at most one value per year.
    """
    return first_per_key(
        filter_finite_values(panel_df).filter(is_indicator(indicator)),
        OBSERVATION_KEY,
        ["row_no"],
    )


def get_positive_indicator_values(panel_df: DataFrame, indicator: str) -> DataFrame:
    """Apply :func:`get_indicator_values` to positive values only, for use in log transforms."""
    return get_indicator_values(panel_df.filter(F.col("value") > 0), indicator)
