"""Learning income groups from indicator values."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelbook.functions.panel import is_indicator
from panelbook.indicators import GDP_PER_CAPITA
from panelbook.operators.cleaning import filter_finite_values
from panelbook.operators.descriptions import descriptions
from panelbook.operators.joins import lookup, with_group_aggregates
from panelbook.operators.picking import first_per_key
from panelbook.schemas import SERIES_KEY
from panelbook.scratch import stage

INCOME_GROUPS = (
    "Low income",
    "Lower middle income",
    "Upper middle income",
    "High income",
)

# The first features are GDP per capita and its absence. All other indicators share those behind.
_WEALTH, _LACKS_WEALTH, _FIRST_SHARED = range(3)


def _assign_splits(panel: DataFrame, test_every: int) -> DataFrame:
    described = descriptions(panel, "country_code", ["income_level"])
    is_test = F.col("first_row_no") % test_every == 0
    labelled_role = F.when(is_test, "test").otherwise("train")
    role = F.when(F.col("income_level").isin(*INCOME_GROUPS), labelled_role).otherwise(
        "unlabelled"
    )
    first = first_per_key(described, ["country_code"], ["first_row_no"])
    return first.select("country_code", "income_level", role.alias("role"))


def _get_latest_scores(figures: DataFrame) -> DataFrame:
    """Each series' latest figure on a log-like scale, standardized within its indicator."""
    levels = figures.groupBy(*SERIES_KEY).agg(
        F.asinh(F.max_by("value", "year")).alias("level")
    )
    spread = F.when(F.min("level") < F.max("level"), F.stddev_pop("level"))
    compared = with_group_aggregates(
        stage(levels, "levels"), ["indicator_code"], mean=F.avg("level"), spread=spread
    )
    score = F.coalesce((F.col("level") - F.col("mean")) / F.col("spread"), F.lit(0.0))
    return compared.select(*SERIES_KEY, score.alias("score"))


def _sparse_vector(size: int, entries: Column) -> Column:
    """MLlib's vector of sorted ``slot`` and ``score`` pairs. Only a reader can make one in SQL."""
    fields = {"type": 0, "size": size, "indices": entries.slot, "values": entries.score}
    vector = F.struct(
        *[F.lit(field).alias(name) for name, field in fields.items()]
    ).alias("vector")
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


def _with_features(countries: DataFrame, figures: DataFrame, slots: int) -> DataFrame:
    """GDP per capita all but decides the group, so other indicators count only in its absence."""
    scores = _get_latest_scores(figures)
    code = F.col("country_code")
    wealth = scores.filter(is_indicator(GDP_PER_CAPITA))
    lacking = countries.select(code).join(wealth, "country_code", "left_anti")
    shared_slot = _FIRST_SHARED + F.pmod(F.hash("indicator_code"), F.lit(slots))
    entries = F.sort_array(F.collect_list(F.struct("slot", "score")))
    features = (
        wealth.select(code, F.lit(_WEALTH).alias("slot"), "score")
        .union(lacking.select(code, F.lit(_LACKS_WEALTH), F.lit(1.0)))
        .union(
            lookup(scores, lacking, ["country_code"]).select(code, shared_slot, "score")
        )
        .groupBy(code, "slot")
        .agg(F.sum("score").alias("score"))
        .groupBy(code)
        .agg(_sparse_vector(_FIRST_SHARED + slots, entries).alias("features"))
    )
    return stage(countries.join(features, "country_code"), "features")


def classify_income(
    panel: DataFrame, test_every: int = 5, slots: int = 4096
) -> DataFrame:
    """Predict an income group for every country by multinomial logistic regression.

    It learns from GDP per capita and all other indicators, which are hashed into ``slots``.
    Countries in none of the four groups have the ``role`` ``unlabelled``. Of the others, those
    whose first ``row_no`` is divisible by ``test_every`` are held out as ``test``, and the rest
    ``train``. Without any training country, nothing is predicted.
    """
    roles = stage(_assign_splits(panel, test_every), "roles")
    countries = _with_features(roles, filter_finite_values(panel), slots)
    training = countries.filter(F.col("role") == "train")
    seen = sorted(training.agg(F.collect_set("income_level")).first()[0])
    groups = F.lit(seen).cast("array<string>")
    if len(seen) > 1:
        label = F.array_position(groups, F.col("income_level")) - 1
        learner = LogisticRegression(
            family="multinomial", regParam=1e-3, maxIter=50, tol=1e-4
        )
        scored = learner.fit(training.withColumn("label", label)).transform(countries)
    else:
        scored = countries.withColumn("prediction", F.lit(0))
    predicted = F.get(groups, F.col("prediction").cast("int"))
    return scored.select(
        "country_code", "income_level", "role", predicted.alias("predicted")
    )
