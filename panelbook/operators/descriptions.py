"""The names and attributes that a long panel repeats on every row of a country or indicator."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbook.operators.joins import lookup
from panelbook.operators.picking import first_per_key
from panelbook.schemas import COUNTRY_ATTRIBUTES
from panelbook.scratch import stage


def descriptions(panel: DataFrame, code: str, attributes: Sequence[str]) -> DataFrame:
    """Each distinct description of a code, with its ``first_row_no`` and its ``row_count``."""
    return panel.groupBy(code, *attributes).agg(
        F.min("row_no").alias("first_row_no"), F.count("*").alias("row_count")
    )


def get_first_attributes(
    panel: DataFrame, code: str, attributes: Sequence[str]
) -> DataFrame:
    """One row per code, with all attributes taken together from its first row."""
    # Many rows repeat few descriptions; hashing those first saves sorting the whole panel.
    distinct = descriptions(panel, code, attributes)
    return first_per_key(distinct, [code], ["first_row_no"]).select(code, *attributes)


def get_country_attributes(panel: DataFrame) -> DataFrame:
    """Each country's names, region and income group, nulls included."""
    return get_first_attributes(panel, "country_code", COUNTRY_ATTRIBUTES)


def attach_attributes(
    figures: DataFrame, panel: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Add names and attributes to bare figures that are about to join ``panel``.

    A code keeps the description that the panel has for it, so that the result still loads into a
    star schema. Only new codes are described by the ``arrivals`` that brought them.
    """
    described = {
        "indicator_code": ("indicator_name",),
        "country_code": COUNTRY_ATTRIBUTES,
    }
    rows = figures
    for code, attributes in described.items():
        known = get_first_attributes(panel, code, attributes).withColumn(
            "is_new", F.lit(False)
        )
        new = get_first_attributes(arrivals, code, attributes).withColumn(
            "is_new", F.lit(True)
        )
        chosen = first_per_key(known.unionByName(new), [code], ["is_new"]).drop(
            "is_new"
        )
        # Often all figures share a few codes. Cut down to those, the table is broadcast, where a
        # shuffle would gather all rows of a code in one task.
        needed = chosen.join(figures.select(code).distinct(), code, "left_semi")
        rows = lookup(rows, stage(needed, "descriptions"), [code], "left")
    return rows
