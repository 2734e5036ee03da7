"""Regression that scans the training data only once, regardless of its size.

Rows with identical inputs are aggregated into weighted samples before MLlib iterates. The fitted
model is returned as a column expression, so scoring is a plain projection.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.workspace import checkpoint_eagerly

# A small ridge penalty stabilizes the fit under collinearity or perfect separation.
_REG_PARAM = 1e-4
# Round coefficients so that they do not depend on the order in which tasks finish.
_DECIMAL_PLACES = 6


def fit_linear(
    df: DataFrame, input_cols: Sequence[str], features: Sequence[Column], label_col: str
) -> Column:
    """Return the least-squares prediction of ``label_col``, or null if there are no training rows.

    ``features`` are numeric or boolean expressions over ``input_cols``. Null features count as 0.
    """
    prediction = _fit_glm(df, input_cols, features, label_col, "gaussian")
    return F.lit(prediction).cast("double")


def fit_logistic(
    df: DataFrame, input_cols: Sequence[str], features: Sequence[Column], label_col: str
) -> Column:
    """Return the probability that ``label_col`` is true, or 0.5 if there are no training rows."""
    prediction = _fit_glm(df, input_cols, features, label_col, "binomial")
    return F.lit(0.5 if prediction is None else prediction)


def _fit_glm(
    df: DataFrame,
    input_cols: Sequence[str],
    features: Sequence[Column],
    label_col: str,
    family: str,
) -> Column | float | None:
    features = [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    train_df = checkpoint_eagerly(
        df.groupBy(*input_cols).agg(
            F.count("*").alias("weight"),
            F.sum(F.col(label_col).cast("double")).alias("total"),
        )
    ).withColumn("label", F.col("total") / F.col("weight"))

    varies = [F.min(column) < F.max(column) for column in (F.col("label"), *features)]
    mean, label_varies, *feature_mask = train_df.agg(
        F.sum("total") / F.sum("weight"), *varies
    ).first()
    features = [
        feature for feature, has_variance in zip(features, feature_mask) if has_variance
    ]
    if not label_varies or not features:
        return mean

    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_REG_PARAM
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(F.array(*features)))
    )
    linear_predictor = F.lit(round(model.intercept, _DECIMAL_PLACES))
    for coefficient, feature in zip(model.coefficients, features):
        linear_predictor += round(float(coefficient), _DECIMAL_PLACES) * feature
    return (
        1 / (1 + F.exp(-linear_predictor)) if family == "binomial" else linear_predictor
    )
