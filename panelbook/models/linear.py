"""Linear models fitted with MLlib and applied as column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Just enough regularization to keep the normal equations solvable with collinear features.
_RIDGE_PENALTY = 1e-6
# The low-order bits of a distributed sum depend on task order. Fitted parameters are rounded to
# this many decimals so that the same input produces identical predictions.
_DECIMALS = 8


def deterministic_mean(column: Column | str) -> Column:
    """Aggregate function: return the mean, rounded to be reproducible across runs."""
    return F.round(F.avg(column), _DECIMALS)


def fit_linear(df: DataFrame, feature_cols: Sequence[str], label_col: str) -> Column:
    """Regress ``label_col`` on non-null ``feature_cols`` in one pass and return the prediction.

    Rows with a missing label are ignored. If no labelled rows remain, the prediction is 0.
    """
    train_df = df.dropna(subset=[label_col]).select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.col(label_col).alias("label"),
    )
    if train_df.isEmpty():
        return F.lit(0.0)
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(train_df)
    weights = zip(
        feature_cols,
        model.coefficients.toArray().round(_DECIMALS).tolist(),
        strict=True,
    )
    intercept = F.lit(round(model.intercept, _DECIMALS))
    return sum((F.col(name) * weight for name, weight in weights), intercept)
