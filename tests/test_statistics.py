"""Check approximations and statistics with no SQL equivalent against exact and published values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import run_sql, sorted_tuples
from tests.samples import make_dataframe, make_transaction
from tillwatch.functions.tails import (
    chi_square_tail,
    kolmogorov_p_value,
    normal_p_value,
)
from tillwatch.operators import metrics
from tillwatch.operators.correlation import covariance_matrix
from tillwatch.operators.reshape import create_local_df
from tillwatch.plans import sql
from tillwatch.plans.catalog import QUERIES
from tillwatch.schema import CONTINUOUS, FEATURES, NON_FLAG_FEATURES


def read_features(folder):
    transactions = (
        pd.read_parquet(f"{folder}/raw_transactions.parquet")
        .set_index("id")
        .sort_index()
    )
    return (
        transactions[list(FEATURES)]
        .astype(float)
        .replace([math.inf, -math.inf], math.nan)
    )


def assert_near_rank(values, estimate, quantile):
    values = values.dropna()
    if values.empty:
        assert pd.isna(estimate)
        return
    tolerance = 0.001 + 1 / len(values)
    assert (values < estimate).mean() <= quantile + tolerance
    assert (values <= estimate).mean() >= quantile - tolerance


@pytest.mark.parametrize(
    ("statistic", "degrees", "tail"),
    [
        (3.841458820694124, 1, 0.05),
        (9.21034037197618, 2, 0.01),
        (11.070497693516351, 5, 0.05),
        (124.34211340400407, 100, 0.05),
        (0.0, 7, 1.0),
        (1e12, 20, 0.0),
        (1e-3, 5_000, 1.0),
    ],
)
def test_chi_square_tails_match_published_tables(statistic, degrees, tail):
    assert chi_square_tail(statistic, degrees) == pytest.approx(tail, abs=1e-12)


def test_normal_and_kolmogorov_p_values_match_published_tables(spark):
    p_values_df = spark.range(1).select(
        normal_p_value(F.lit(-1.959963984540054)),
        kolmogorov_p_value(F.lit(1.3580986393225505)),
        kolmogorov_p_value(F.lit(0.8275735551899077)),
    )
    assert list(p_values_df.first()) == pytest.approx([0.05, 0.05, 0.5], abs=1e-12)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_mcar_test_matches_pandas(spark, folders, tables):
    values = read_features(folders[tables])[list(NON_FLAG_FEATURES)]
    covariance = values.cov().to_numpy()
    centred = (values - values.mean()).to_numpy()
    observed = ~np.isnan(centred)
    patterns = [pattern for pattern in np.unique(observed, axis=0) if pattern.any()]
    statistic = 0.0
    for pattern in patterns:
        group = centred[(observed == pattern).all(axis=1)][:, pattern]
        solution = np.linalg.lstsq(covariance[pattern][:, pattern], group.mean(axis=0))[
            0
        ]
        statistic += group.sum(axis=0) @ solution
    dof = int(np.sum(patterns)) - len(NON_FLAG_FEATURES)
    p_value = chi_square_tail(statistic, dof)

    *actual, rejected = QUERIES["mcar_test"](spark, folders[tables]).first()
    assert actual == pytest.approx([len(patterns), statistic, dof, p_value], rel=1e-9)
    assert rejected == (p_value < 0.05)


def test_mcar_test_requires_complete_covariance_matrix(spark, folders, tmp_path):
    assert sorted_tuples(QUERIES["mcar_test"](spark, folders["empty"])) == [
        (0, 0.0, 1, 1.0, False)
    ]
    single_row_df = make_dataframe(spark, "raw_transactions", [make_transaction(1)])
    single_row_df.write.parquet(f"{tmp_path}/raw_transactions.parquet")
    assert sorted_tuples(QUERIES["mcar_test"](spark, str(tmp_path))) == [
        (1, None, 1, None, None)
    ]


def test_covariance_is_stable_under_large_offset(spark):
    df = spark.range(1_000).selectExpr("id % 7 AS a", "id % 11 + id % 7 AS b")
    expected = sorted_tuples(covariance_matrix(df, ["a", "b"]), "covariance")
    shifted_df = covariance_matrix(df.withColumn("a", F.col("a") + 1e7), ["a", "b"])
    assert np.ravel(sorted_tuples(shifted_df, "covariance")) == pytest.approx(
        np.ravel(expected), abs=1e-8
    )


def test_tied_scores_count_as_one_threshold(spark):
    outcomes = [(True, 0.9), (False, 0.5), (True, 0.5), (False, 0.1)]
    df = create_local_df(spark, outcomes, "actual_fraud boolean, p double")
    actual = metrics.compute_ranking_metrics(df, "p").first()
    assert list(actual) == pytest.approx([4, 2, 3.5 / 4, (1 + 2 / 3) / 2])


@pytest.mark.parametrize("tables", ["medium", "odd", "flat", "empty"])
def test_approx_quartiles_are_within_rank_tolerance(spark, folders, tables):
    values = read_features(folders[tables])
    estimates = sorted_tuples(
        QUERIES["approx_feature_quartiles"](spark, folders[tables])
    )
    assert len(estimates) == 21
    for feature, percentile, n_values, estimate in estimates:
        assert n_values == values[feature].count()
        assert_near_rank(values[feature], estimate, percentile / 100)


@pytest.mark.parametrize("tables", ["medium", "odd", "flat"])
def test_approx_median_imputation_fills_only_missing_values(spark, folders, tables):
    values = read_features(folders[tables])[list(CONTINUOUS)]
    imputed = QUERIES["approx_median_imputation"](spark, folders[tables]).toPandas()
    imputed = imputed.set_index("id").sort_index().astype(float)
    assert (imputed["n_filled"] == values.isna().sum(axis=1)).all()
    for name in CONTINUOUS:
        is_missing = values[name].isna()
        assert (imputed[name][~is_missing] == values[name][~is_missing]).all()
        for fill_value in imputed[name][is_missing].unique():
            assert_near_rank(values[name], fill_value, 0.5)


@pytest.mark.parametrize("tables", ["medium", "odd", "flat", "empty"])
def test_approx_ranking_metrics_are_within_tolerance(spark, folders, tables):
    exact = run_sql(
        sql.render_sql("evaluate_registered_models"), folders[tables]
    ).to_pylist()
    (expected,) = (row for row in exact if row["is_live"])
    estimate = QUERIES["approx_ranking_metrics"](spark, folders[tables]).first()
    assert estimate.n_transactions == len(read_features(folders[tables]))
    assert estimate.roc_auc == pytest.approx(expected["roc_auc"], abs=0.002)
    assert estimate.average_precision == pytest.approx(
        expected["average_precision"], abs=0.01
    )


def test_scores_closer_than_histogram_resolution_are_ranked_exactly(spark):
    close_scores_df = spark.range(200).selectExpr(
        "id >= 150 AS actual_fraud", "0.3D + id * 1e-12 AS p"
    )
    assert sorted_tuples(metrics.estimate_ranking_metrics(close_scores_df, "p")) == [
        (200, 50, 1.0, 1.0)
    ]


@pytest.mark.parametrize("tables", ["medium", "odd", "flat", "empty"])
def test_approx_drift_scores_are_within_tolerance(spark, folders, tables):
    current_values_cte = f"WITH current_values AS ({sql.render_sql('weekly_values')})"
    exact = run_sql(
        f"{current_values_cte} FROM ({sql.render_sql('distances')})", folders[tables]
    )
    exact = {row["feature"]: row for row in exact.to_pylist()}
    estimates = sorted_tuples(QUERIES["approx_drift_scores"](spark, folders[tables]))
    assert len(estimates) == len(CONTINUOUS)
    for feature, n_baseline, n_current, score, drifted in estimates:
        expected = exact[feature]
        assert (n_baseline, n_current) == (
            expected["n_baseline"],
            expected["n_current"],
        )
        tolerance = max(0.01, 0.02 * (expected["wasserstein"] or 0))
        assert score == pytest.approx(expected["wasserstein"], abs=tolerance)
        assert drifted == (score is not None and score >= 0.1)
