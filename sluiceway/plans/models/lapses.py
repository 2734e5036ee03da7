"""Predict which paying subscriptions will miss the next month's payment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluiceway.clock import DEFAULT_RUN_TIME, RunTime
from sluiceway.functions.dates import month_index
from sluiceway.operators.regression import fit_logistic
from sluiceway.plans.subscriptions.rules import (
    with_reporting_columns,
    filter_valid_payments,
)
from sluiceway.sources.tables import read_tables
from sluiceway.workspace import materialize_to_parquet

_FEATURE_COLUMNS = (
    "months_paid",
    "after_gap",
    "months_of_term_left",
    "due_day",
    "paid_before_due_day",
)


def _build_monthly_features(subscriptions: DataFrame, payments: DataFrame) -> DataFrame:
    """Build month-end features and the ``lapsed`` label for each subscription and paid month.

    Only ``lapsed`` uses future data. Each window partition holds one row per month, regardless of
    how many payments the subscription has.
    """
    month = F.col("month")
    window = Window.partitionBy("subscription_id").orderBy(month)
    months_left = month_index("end_date") - month
    due_day = F.dayofmonth("effective_date")
    return (
        filter_valid_payments(payments)
        .groupBy("subscription_id", month_index("payment_date").alias("month"))
        .agg(F.dayofmonth(F.max("payment_date")).alias("last_paid_day"))
        .join(with_reporting_columns(subscriptions), "subscription_id")
        .select(
            "subscription_id",
            "fi_id",
            month,
            F.least(F.row_number().over(window), F.lit(24)).alias("months_paid"),
            (F.lag(month).over(window) < month - 1).alias("after_gap"),
            F.greatest(F.least(months_left, F.lit(2)), F.lit(-1)).alias(
                "months_of_term_left"
            ),
            due_day.alias("due_day"),
            (F.col("last_paid_day") < due_day).alias("paid_before_due_day"),
            (~F.lead(month).over(window).eqNullSafe(month + 1)).alias("lapsed"),
        )
    )


def _regression_terms() -> list[Column]:
    # A payment due late in the month can roll over into the next, leaving a month with no payment.
    late_month_offset = F.greatest(F.col("due_day") - 20, F.lit(0))
    rolled_over = F.col("paid_before_due_day").cast("int")
    return [
        F.log("months_paid"),
        F.col("months_paid") == 1,
        F.col("after_gap"),
        *[F.col("months_of_term_left") == months_left for months_left in (1, 0, -1)],
        late_month_offset,
        rolled_over,
        late_month_offset * rolled_over,
    ]


def predict_lapses(
    subscriptions: DataFrame, payments: DataFrame, paid_in: RunTime
) -> DataFrame:
    """Predict the next-month lapse probability for subscriptions paid in ``paid_in``'s month.

    The model is trained on earlier months, whose labels were known by the end of that month.
    ``lapsed`` is the actual outcome, based on the data available in ``payments``.
    """
    observed_payments = payments.filter(
        F.col("payment_date") <= paid_in.plus_months(1).month_end
    )
    features = materialize_to_parquet(
        _build_monthly_features(subscriptions, observed_payments), "paid-months"
    )
    scoring_month = month_index(F.lit(paid_in.day))
    probability = fit_logistic(
        features.filter(F.col("month") < scoring_month),
        _FEATURE_COLUMNS,
        _regression_terms(),
        "lapsed",
    )
    return features.filter(F.col("month") == scoring_month).select(
        "subscription_id", "fi_id", "lapsed", probability.alias("probability")
    )


def payment_lapse_risk(
    spark: SparkSession, data_dir: str, run: RunTime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return predicted and actual lapses for the last complete month before the run."""
    subscriptions, payments = read_tables(spark, data_dir, "subscriptions", "payments")
    return predict_lapses(subscriptions, payments, paid_in=run.plus_months(-2))
