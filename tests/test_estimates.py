"""Tests that compare sketches with exact results and evaluate models on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sluiceway.clock import DEFAULT_RUN_TIME
from sluiceway.plans.campaigns.lists import approx_list_reach, estimate_reach
from sluiceway.plans.models.lapses import payment_lapse_risk, predict_lapses
from sluiceway.plans.models.prospects import (
    conversion_propensity,
    estimate_missing_scores,
    estimate_scores,
    predict_conversion,
)
from sluiceway.plans.prospects.distances import (
    approx_branch_distance_quantiles,
    distance_quantiles,
)
from sluiceway.sources.tables import read_tables
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.tables import make_df, values


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def assert_are_quantiles(row, distances):
    sorted_distances = np.sort(np.array(distances, float))
    assert row.prospect_rows == len(sorted_distances)
    for value, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
        ranks = np.flatnonzero(sorted_distances == float(value)) + 1
        assert (
            np.abs(ranks - quantile * len(sorted_distances)).min()
            <= 0.002 * len(sorted_distances) + 1
        )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_branch_quantiles_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = connect_duckdb(data_dir).execute("""
        SELECT fi_id, branch_id, list(distance_to_branch)
        FROM (FROM prospects UNION ALL BY NAME FROM sparse_prospects)
        WHERE distance_to_branch IS NOT NULL GROUP BY ALL
    """)
    distances_by_branch = {
        (tenant, branch): distances for tenant, branch, distances in exact.fetchall()
    }
    for row in approx_branch_distance_quantiles(spark, data_dir).collect():
        assert_are_quantiles(row, distances_by_branch.pop((row.fi_id, row.branch_id)))
    assert not distances_by_branch


def test_branch_quantiles_across_many_partitions(spark):
    distance = (F.col("id") / 100).cast("decimal(10,2)").alias("distance_to_branch")
    df = spark.range(0, 200_000, numPartitions=40).select(
        F.lit(1).alias("fi_id"), F.lit("b").alias("branch_id"), distance
    )
    (row,) = distance_quantiles(df, df.limit(0)).collect()
    assert_are_quantiles(row, np.arange(200_000) / 100)


@pytest.mark.parametrize("tables", ["awkward_dir", "large_sample_dir"])
def test_reach_per_list_and_tenant_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = connect_duckdb(data_dir).execute("""
        SELECT fi_id, list_id, count(*), count(DISTINCT customer_key) FROM mailing_list
        WHERE fi_id IS NOT NULL AND list_id IS NOT NULL AND rtrim(customer_key, ' ') <> ''
        GROUP BY fi_id, ROLLUP (list_id) ORDER BY 1, 2 NULLS FIRST
    """)
    estimates = values(approx_list_reach(spark, data_dir))
    for approx_row, exact_row in zip(estimates, exact.fetchall(), strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3] == pytest.approx(exact_row[3], rel=0.04, abs=1)


def test_reach_deduplicates_customers_across_large_lists(spark):
    members = spark.range(300_000).select(
        F.lit(1).alias("fi_id"),
        F.col("id").cast("string").alias("customer_key"),
        F.explode(F.lit(["a", "b"])).alias("list_id"),
    )
    estimates = [
        count for (count,) in values(estimate_reach(members), "customer_estimate")
    ]
    assert estimates == pytest.approx([300_000] * 3, rel=0.04)


def test_conversion_model_outperforms_vendor_score(spark, large_sample_dir):
    scores = connect_duckdb(large_sample_dir).execute(
        "SELECT fi_id, prospect_key, coalesce(max(score), -1) AS score FROM prospects GROUP BY ALL"
    )
    predictions = (
        conversion_propensity(spark, large_sample_dir).toPandas().merge(scores.df())
    )
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    baseline_auc = area_under_curve(test.score, test.converted)
    assert area_under_curve(test.probability, test.converted) > baseline_auc + 0.03
    assert train.probability.mean() == pytest.approx(train.converted.mean(), rel=0.01)


def test_held_out_labels_do_not_leak_into_conversion_model(spark, sample_dir):
    prospects, mapping = read_tables(
        spark, sample_dir, "prospects", "prospect_customer_mapping"
    )
    baseline = predict_conversion(prospects, mapping, DEFAULT_RUN_TIME)
    held_out = baseline.where(F.col("split") == "test")
    train_mapping = mapping.join(held_out, ["fi_id", "prospect_key"], "left_anti")
    result = predict_conversion(prospects, train_mapping, DEFAULT_RUN_TIME)
    assert result.where(F.col("converted") & (F.col("split") == "test")).isEmpty()
    assert values(result.drop("converted")) == values(baseline.drop("converted"))


def test_conversion_output_matches_sql_on_edge_cases(spark, awkward_dir):
    result = conversion_propensity(spark, awkward_dir)
    expected = """
        SELECT fi_id, prospect_key,
               if(min(data_load_date) >= DATE '2024-02-01', 'test', 'train') AS split,
               EXISTS (FROM prospect_customer_mapping m
                       WHERE (m.fi_id, m.prospect_key) = (p.fi_id, p.prospect_key)
                         AND rtrim(customer_key, ' ') <> '') AS converted,
               true AS probability
        FROM prospects p WHERE rtrim(prospect_key, ' ') <> '' GROUP BY fi_id, prospect_key
    """
    in_range = F.col("probability").between(0, 1)
    assert_matches_sql(
        result.withColumn("probability", in_range), expected, awkward_dir
    )


def test_score_model_outperforms_linear_regression(spark, large_sample_dir):
    predictions = estimate_missing_scores(spark, large_sample_dir).toPandas()
    predictions = predictions.dropna(subset=["age", "distance_to_branch"]).assign(one=1)
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    feature_columns = ["one", "age", "distance_to_branch"]
    coefficients, *_ = np.linalg.lstsq(
        train[feature_columns].astype(float), train.score
    )
    baseline_mse = (
        (test[feature_columns].astype(float) @ coefficients - test.score) ** 2
    ).mean()
    assert ((test.estimated_score - test.score) ** 2).mean() < baseline_mse


def test_score_output_matches_sql_on_edge_cases(spark, awkward_dir):
    result = estimate_missing_scores(spark, awkward_dir)
    expected = """
        SELECT fi_id, prospect_key, split, if(age BETWEEN 1 AND 120, age, NULL) AS age,
               distance_to_branch, score, true AS estimated_score
        FROM (
            SELECT *, 2023 - try(regexp_extract(individual_age_ccyymm, '^(\\d{4})\\d\\d$', 1)::INT)
                          AS age,
                   CASE WHEN score IS NULL THEN 'unscored'
                        WHEN data_load_date >= DATE '2024-02-01' THEN 'test'
                        ELSE 'train' END AS split
            FROM prospects
            UNION ALL BY NAME SELECT *, 'sparse' AS split FROM sparse_prospects
        )
    """
    is_finite = F.abs("estimated_score") < float("inf")
    assert_matches_sql(
        result.withColumn("estimated_score", is_finite), expected, awkward_dir
    )


def test_score_model_trains_on_earlier_months_only(spark):
    sparse_df = make_df(spark, "sparse_prospects", [{"fi_id": 1, "age": 30}])

    def get_estimates(*dated_scores):
        rows = [
            {"fi_id": 1, "score": score, "data_load_date": day}
            for score, day in dated_scores
        ]
        result = estimate_scores(
            make_df(spark, "prospects", rows), sparse_df, DEFAULT_RUN_TIME
        )
        return {estimate for (estimate,) in values(result, "estimated_score")}

    assert get_estimates((900, "2024-02-01")) == {None}
    assert get_estimates((900, "2024-02-01"), (100, "2024-01-31"), (300, None)) == {200}


def test_perfectly_separable_labels_yield_valid_probabilities(spark):
    prospects = [
        {"fi_id": 1, "prospect_key": str(score), "score": score} for score in (100, 900)
    ]
    mapping = [{"fi_id": 1, "prospect_key": "900", "customer_key": "c"}]
    result = predict_conversion(
        make_df(spark, "prospects", prospects),
        make_df(spark, "prospect_customer_mapping", mapping),
        DEFAULT_RUN_TIME,
    )
    probabilities = dict(values(result, "prospect_key", "probability"))
    assert 0 <= probabilities["100"] < 0.5 < probabilities["900"] <= 1


def test_lapse_model_outperforms_paid_months_baseline(spark, large_sample_dir):
    paid_months = connect_duckdb(large_sample_dir).execute("""
        SELECT subscription_id, count(DISTINCT last_day(payment_date)) AS months FROM payments
        WHERE rtrim(payment_id, ' ') <> '' AND payment_date < DATE '2024-01-01' GROUP BY ALL
    """)
    predictions = (
        payment_lapse_risk(spark, large_sample_dir).toPandas().merge(paid_months.df())
    )
    baseline_auc = area_under_curve(-predictions.months, predictions.lapsed)
    assert (
        area_under_curve(predictions.probability, predictions.lapsed)
        > baseline_auc + 0.03
    )
    assert predictions.probability.mean() == pytest.approx(
        predictions.lapsed.mean(), abs=0.03
    )


def test_future_payments_do_not_leak_into_lapse_model(spark, sample_dir):
    subscriptions, payments = read_tables(
        spark, sample_dir, "subscriptions", "payments"
    )
    december_run = DEFAULT_RUN_TIME.plus_months(-2)
    past_payments = payments.where(F.col("payment_date") <= december_run.month_end)
    baseline, result = (
        predict_lapses(subscriptions, df, december_run)
        for df in (past_payments, payments)
    )
    assert values(baseline.drop("lapsed")) == values(result.drop("lapsed"))


def test_lapse_output_matches_sql_on_edge_cases(spark, awkward_dir):
    result = payment_lapse_risk(spark, awkward_dir)
    expected = """
        SELECT subscription_id, coalesce(fi_id, 0) AS fi_id,
               NOT bool_or(last_day(payment_date) = DATE '2024-01-31') AS lapsed,
               true AS probability
        FROM subscriptions JOIN payments USING (subscription_id)
        WHERE rtrim(payment_id, ' ') <> ''
        GROUP BY ALL HAVING bool_or(last_day(payment_date) = DATE '2023-12-31')
    """
    in_range = F.col("probability").between(0, 1)
    assert_matches_sql(
        result.withColumn("probability", in_range), expected, awkward_dir
    )
