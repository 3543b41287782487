"""Cross-sectional comparisons of all countries for one indicator and year.

Cross-sections grow with the data, so these operators avoid collecting a large one in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbook.functions.numeric import percent_change
from panelbook.functions.text import empty_to_null
from panelbook.operators.ordering import rank_descending, with_median
from panelbook.operators.series import previous_year_value
from panelbook.schemas import OBSERVATION_KEY

CROSS_SECTION_KEY = ("indicator_code", "year")

# The median absolute deviation of a standard normal distribution.
_MAD_SCALE_FACTOR = 0.6745


def compute_rankings(df: DataFrame) -> DataFrame:
    """Rank each value overall and within its region, and add the year-over-year rank change."""
    ranked_df = rank_descending(
        df.select(
            *OBSERVATION_KEY, "value", empty_to_null(F.col("region")).alias("region")
        ),
        "value",
        within=CROSS_SECTION_KEY,
        member="country_code",
        ranks={"overall_rank": [], "region_rank": ["region"]},
    )
    return ranked_df.select(
        *OBSERVATION_KEY,
        "value",
        "overall_rank",
        F.col("overall_rank_of").alias("ranked"),
        F.when(F.col("region").isNotNull(), F.col("region_rank")).alias("region_rank"),
    ).withColumn(
        "places_gained", previous_year_value("overall_rank") - F.col("overall_rank")
    )


def detect_change_outliers(
    df: DataFrame, threshold: float = 3.5, min_changes: int = 10
) -> DataFrame:
    """Return year-over-year percent changes that are outliers relative to other countries.

    The ``score`` is the modified z-score of Iglewicz and Hoaglin. It uses exact medians, which are
    robust to the outliers being detected.
    """
    previous_value = F.col("previous")
    changes_df = (
        df.select(
            *OBSERVATION_KEY, "value", previous_year_value("value").alias("previous")
        )
        .filter(previous_value > 0)
        .select(
            *OBSERVATION_KEY,
            percent_change(previous_value, F.col("value")).alias("delta_pct"),
        )
    )
    deviation = F.col("delta_pct") - F.col("median_pct")
    deviations_df = with_median(
        changes_df,
        "delta_pct",
        "median_pct",
        CROSS_SECTION_KEY,
        "country_code",
        min_rows=min_changes,
    ).withColumn("distance", F.abs(deviation))
    score = F.try_divide(_MAD_SCALE_FACTOR * deviation, F.col("mad_pct"))
    return (
        with_median(
            deviations_df, "distance", "mad_pct", CROSS_SECTION_KEY, "country_code"
        )
        .select(
            *OBSERVATION_KEY, "delta_pct", "median_pct", "mad_pct", score.alias("score")
        )
        .filter(F.abs("score") > threshold)
    )


def estimate_value_quantiles(df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return the exact min and max and the approximate p10, p50 and p90 of each cross-section.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    percentiles = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    return df.groupBy(*CROSS_SECTION_KEY).agg(
        F.count("*").alias("row_count"),
        F.min("value").alias("min_value"),
        *[percentiles[i].alias(name) for i, name in enumerate(["p10", "p50", "p90"])],
        F.max("value").alias("max_value"),
    )
