"""Prospect models: conversion propensity and imputation of the main vendor's score."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.clock import DEFAULT_RUN_TIME, RunTime
from sluiceway.functions.dates import is_before_day
from sluiceway.functions.text import has_text
from sluiceway.operators.regression import fit_linear, fit_logistic
from sluiceway.plans.prospects.conversion import converted_prospects
from sluiceway.plans.prospects.vendors import PROSPECT_TABLES, union_vendor_prospects
from sluiceway.schemas import PROSPECT_KEY
from sluiceway.sources.tables import read_tables
from sluiceway.workspace import checkpoint_eagerly

# Branch distances above this are assumed to be geocoding errors and treated as null.
MAX_PLAUSIBLE_DISTANCE = 200


def _plausible_age(age: Column) -> Column:
    return F.when(age.between(1, 120), age)


def _age_from_birth_month(run: RunTime) -> Column:
    """Compute age at the end of the year before the run, which requires only the birth year."""
    birth_year_month = F.col("individual_age_ccyymm")
    birth_year = F.when(
        birth_year_month.rlike(r"^[0-9]{6}\z"), F.substring(birth_year_month, 1, 4)
    ).cast("int")
    return _plausible_age(run.at.year - 1 - birth_year)


def _plausible_distance() -> Column:
    distance = F.col("distance_to_branch").cast("double")
    return F.when(distance.between(0, MAX_PLAUSIBLE_DISTANCE), distance)


def _train_test_split(run: RunTime) -> Column:
    """Assign rows loaded in or after the run month to the test set and the rest to training."""
    return F.when(~is_before_day("data_load_date", run.month_start), "test").otherwise(
        "train"
    )


def predict_conversion(
    prospects: DataFrame, mapping: DataFrame, run: RunTime
) -> DataFrame:
    """Predict conversion using logistic regression on score, distance, age and email presence.

    Features are bucketed into narrow bins to limit the number of distinct combinations in the fit.
    """
    features = {
        "score_band": F.floor(F.max("score") / 20),
        "distance_band": F.floor(F.log1p(F.min(_plausible_distance())) * 8),
        "age_band": F.floor(F.max(_age_from_birth_month(run)) / 5),
        "has_email": F.count_if(F.col("email").contains("@")) > 0,
    }
    converted = converted_prospects(mapping).withColumn("converted", F.lit(True))
    labelled = checkpoint_eagerly(
        prospects.filter(has_text("prospect_key"))
        .groupBy(*PROSPECT_KEY)
        .agg(
            F.min("data_load_date").alias("data_load_date"),
            *[expr.alias(name) for name, expr in features.items()],
        )
        .withColumn("split", _train_test_split(run))
        .join(converted, list(PROSPECT_KEY), "left")
        .fillna({"converted": False})
    )

    bands = [F.col(name) for name in ("score_band", "distance_band", "age_band")]
    terms = [*bands, *[band.isNull() for band in bands], F.col("has_email")]
    train = labelled.filter(F.col("split") == "train")
    probability = fit_logistic(train, list(features), terms, "converted")
    return labelled.select(
        *PROSPECT_KEY, "split", "converted", probability.alias("probability")
    )


def estimate_scores(
    prospects: DataFrame, sparse_prospects: DataFrame, run: RunTime
) -> DataFrame:
    """Estimate scores by least squares on age and distance, the features both vendors supply."""
    is_sparse = F.col("is_sparse")
    split = F.when(is_sparse, "sparse").when(F.col("score").isNull(), "unscored")
    age = F.when(is_sparse, _plausible_age(F.col("age"))).otherwise(
        _age_from_birth_month(run)
    )
    features = union_vendor_prospects(prospects, sparse_prospects).select(
        *PROSPECT_KEY,
        split.otherwise(_train_test_split(run)).alias("split"),
        age.alias("age"),
        "distance_to_branch",
        "score",
    )

    distance = _plausible_distance()
    terms = [
        F.col("age"),
        F.col("age").isNull(),
        distance,
        F.log1p(distance),
        distance.isNull(),
    ]
    train = features.filter(F.col("split") == "train")
    estimated_score = fit_linear(train, ["age", "distance_to_branch"], terms, "score")
    return features.withColumn("estimated_score", estimated_score)


def conversion_propensity(
    spark: SparkSession, data_dir: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Predict each prospect's conversion probability, training on loads from earlier months."""
    prospects, mapping = read_tables(
        spark, data_dir, "prospects", "prospect_customer_mapping"
    )
    return predict_conversion(prospects, mapping, run)


def estimate_missing_scores(
    spark: SparkSession, data_dir: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Estimate the main vendor's score for all prospects, including the second vendor's."""
    return estimate_scores(*read_tables(spark, data_dir, *PROSPECT_TABLES), run)
