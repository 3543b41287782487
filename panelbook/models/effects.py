"""Two-way (country and year) fixed effects for an unbalanced panel, by exact least squares.

The full system has one unknown per country, far too many for a single machine. Given the year
effects, however, each country effect is just a mean. Substituting it leaves one equation per year,
whose coefficients Spark aggregates in a single pass, so no iterative solver is needed.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _demean_by_country(column: Column) -> Column:
    return column - F.avg(column).over(Window.partitionBy("country_code"))


def _fit_year_effects(df: DataFrame) -> dict[int, float]:
    years = sorted(df.agg(F.collect_set("year")).first()[0])
    if not years:
        return {}
    countries_df = df.groupBy("country_code").agg(
        F.collect_list(F.struct("year", F.ln("value").alias("log"))).alias("figures"),
        F.avg(F.ln("value")).alias("mean"),
    )
    # Weight of each year in the country's mean.
    weights = [
        F.array_contains("figures.year", year).cast("double") / F.size("figures")
        for year in years
    ]
    equations = sorted(
        countries_df.select("figures", "mean", F.array(*weights).alias("weights"))
        .select(F.inline("figures"), "mean", "weights")
        .groupBy("year")
        .agg(
            F.count("*"),
            F.array(*[F.sum(F.col("weights")[i]) for i in range(len(years))]),
            F.sum(F.col("log") - F.col("mean")),
        )
        .collect()
    )
    _, counts, weight_sums, demeaned_sums = zip(*equations, strict=True)
    # Effects are identified only up to constants, so the system is singular; any solution works.
    effects, *_ = np.linalg.lstsq(
        np.diag(counts) - np.array(weight_sums), demeaned_sums, rcond=1e-12
    )
    return dict(zip(years, effects.tolist(), strict=True))


def fit_country_year_effects(df: DataFrame) -> DataFrame:
    """Fit country and year fixed effects to the log of a single indicator's positive values.

    ``expected`` is the fitted value on the original scale, and ``ratio`` is the observed value
    divided by ``expected``.
    """
    year_effects = _fit_year_effects(df)
    year_effect_map = F.map_from_arrays(
        F.lit(list(year_effects)).cast("array<bigint>"),
        F.lit(list(year_effects.values())).cast("array<double>"),
    )
    ratio = F.exp(_demean_by_country(F.ln("value") - year_effect_map[F.col("year")]))
    return df.withColumn("ratio", ratio).select(
        "country_code",
        "year",
        "value",
        F.try_divide("value", "ratio").alias("expected"),
        "ratio",
    )
