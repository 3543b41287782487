"""German display labels for indicators, regions and income groups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbook import schemas
from panelbook.functions.text import empty_to_null
from panelbook.indicators import GDP, GDP_PER_CAPITA, POPULATION, UNEMPLOYMENT
from panelbook.operators.cleaning import filter_present_values
from panelbook.sources.tables import create_small_table

# Standard dashboard labels, grouped by kind and keyed by the term the source service uses.
STANDARD_LABELS = {
    "indicator": {
        POPULATION: "Bevoelkerung",
        GDP: "BIP (aktuelle US$)",
        GDP_PER_CAPITA: "BIP pro Kopf (berechnet)",
        UNEMPLOYMENT: "Arbeitslosenquote (%)",
    },
    "region": {
        "East Asia & Pacific": "Ostasien & Pazifik",
        "Europe & Central Asia": "Europa & Zentralasien",
        "Latin America & Caribbean": "Lateinamerika & Karibik",
        "Middle East, North Africa, Afghanistan & Pakistan": (
            "Nahost, Nordafrika, Afghanistan & Pakistan"
        ),
        "North America": "Nordamerika",
        "South Asia": "Suedasien",
        "Sub-Saharan Africa": "Subsahara-Afrika",
    },
    "income": {
        "High income": "Hohes Einkommen",
        "Upper middle income": "Oberes mittleres Einkommen",
        "Lower middle income": "Unteres mittleres Einkommen",
        "Low income": "Niedriges Einkommen",
        "Not classified": "Nicht klassifiziert",
    },
}


def create_standard_labels(spark: SparkSession) -> DataFrame:
    """Return the standard labels as a lookup table."""
    records = [
        (term, kind, label)
        for kind, labels_by_term in STANDARD_LABELS.items()
        for term, label in labels_by_term.items()
    ]
    return create_small_table(spark, records, schemas.LABELS)


def _join_labels(
    df: DataFrame,
    labels_df: DataFrame | None,
    kind: str,
    join_key: Column,
    output_col: str,
    fallback: Column,
) -> DataFrame:
    if labels_df is None:
        return df.withColumn(output_col, fallback)
    # Grouping tells the optimizer that the join key is unique, so it can eliminate the join when
    # the label column is unused.
    lookup_df = (
        labels_df.filter(F.col("kind") == kind)
        .groupBy("term")
        .agg(F.max("label_de").alias(output_col))
    )
    joined_df = df.join(lookup_df, join_key == F.col("term"), "left")
    return joined_df.withColumn(
        output_col, F.coalesce(F.col(output_col), fallback)
    ).drop("term")


def build_dashboard_rows(
    panel_df: DataFrame, labels_df: DataFrame | None = None
) -> DataFrame:
    """Build the input for all views: the panel rows that have a value, with display labels.

    Adds ``region_de``, ``income_level_de`` and ``indicator_name_de``. Terms without a label fall
    back to the untranslated text. An empty region or income group becomes null.
    """
    region = empty_to_null(F.col("region"))
    income = empty_to_null(F.col("income_level"))
    df = _join_labels(
        filter_present_values(panel_df),
        labels_df,
        "region",
        region,
        "region_de",
        region,
    )
    df = _join_labels(df, labels_df, "income", income, "income_level_de", income)
    code = F.col("indicator_code")
    name = F.col("indicator_name")
    return _join_labels(df, labels_df, "indicator", code, "indicator_name_de", name)
