"""Default German country names, used when no custom names table is provided."""

from string import ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbook import schemas
from panelbook.sources.tables import read_parquet


def get_german_territory_names(spark: SparkSession) -> DataFrame:
    """Return the German name of each two-letter code in the ICU locale data bundled with Spark."""
    num_letters = len(ascii_uppercase)
    first_index = F.floor(F.col("id") / num_letters)
    second_index = F.col("id") % num_letters
    code = F.concat(F.char(first_index + ord("A")), F.char(second_index + ord("A")))
    name = F.reflect(
        F.lit("com.ibm.icu.util.ULocale"),
        F.lit("getDisplayCountry"),
        F.concat(F.lit("und_"), code),
        F.lit("de"),
    )
    names_df = spark.range(num_letters**2).select(
        code.alias("country_code"), name.alias("name_de")
    )
    # ICU returns unknown codes unchanged, so filter them out.
    return names_df.filter(F.col("name_de") != F.col("country_code"))


def read_territory_names(spark: SparkSession, path: str | None) -> DataFrame:
    """Read German names from ``path``, falling back to the ICU locale data if it is None."""
    if path is None:
        return get_german_territory_names(spark)
    return read_parquet(spark, path, schemas.TERRITORY_NAMES)
