"""Drift queries that compare scored traffic with the baseline of all stored transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.monitoring import backfill_drift, check_drift
from tillwatch.operators import drift, drift_history
from tillwatch.operators.predictions import get_recent_predictions
from tillwatch.schema import CATEGORICAL, CONTINUOUS, FEATURES, FLAGS
from tillwatch.sources.store import (
    Store,
    read_predictions,
    read_table,
    read_transactions,
)


def daily_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift over the last seven days of traffic, and whether to retrain."""
    store = Store.working_copy(spark, data_dir, "raw_transactions", "predictions")
    return check_drift(store).drop("id")


def drift_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's distance metric, drift score and drift flag for the last week."""
    return drift.feature_distances(
        _baseline_and_current_counts(spark, data_dir, FEATURES)
    )


def drift_tests_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's applicable significance test and its p-value for the last week."""
    return drift.feature_tests(_baseline_and_current_counts(spark, data_dir, FEATURES))


def drift_ks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test of last week against the baseline per continuous feature."""
    return drift.kolmogorov_smirnov_test(
        _baseline_and_current_counts(spark, data_dir, CONTINUOUS)
    )


def drift_chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of last week's category counts against the baseline proportions."""
    return drift.chi_square_test(
        _baseline_and_current_counts(spark, data_dir, CATEGORICAL)
    )


def drift_proportion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each binary feature's proportion last week differs from the baseline."""
    return drift.proportion_test(_baseline_and_current_counts(spark, data_dir, FLAGS))


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical feature's Jensen-Shannon distance and most shifted category."""
    return drift.category_shifts(
        _baseline_and_current_counts(spark, data_dir, CATEGORICAL)
    )


def approx_drift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each continuous feature's Wasserstein drift from bounded-size histograms."""
    recent_df = get_recent_predictions(read_predictions(spark, data_dir))
    return drift.estimate_wasserstein(
        read_transactions(spark, data_dir), recent_df, CONTINUOUS
    )


def prediction_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's flag rate over the trailing week with the baseline fraud rate."""
    return drift_history.daily_prediction_drift(
        read_transactions(spark, data_dir), read_predictions(spark, data_dir)
    )


def drift_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily drift scores for every feature, to identify when drift began."""
    return backfill_drift(
        Store.working_copy(spark, data_dir, "raw_transactions", "predictions")
    )


def retrain_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each day's latest stored drift report recommended retraining."""
    return drift_history.retrain_decisions(read_table(spark, data_dir, "drift_reports"))


def _baseline_and_current_counts(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    recent_df = get_recent_predictions(read_predictions(spark, data_dir))
    weighted_df = drift.weigh_by_traffic(read_transactions(spark, data_dir), recent_df)
    return drift.side_counts(weighted_df, features)
