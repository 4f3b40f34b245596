"""Audit queries on the prediction log: model quality, scoring volume and reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import metrics, predictions, segments
from tillwatch.plans.ingestion import decode_messages
from tillwatch.sources.store import read_predictions, read_transactions


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix from each transaction's latest prediction and true label."""
    return metrics.confusion_counts(_read_outcomes(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support of the latest predictions, per class and overall."""
    return metrics.class_report(_read_outcomes(spark, data_dir))


def quality_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's five quality metrics from its latest prediction per transaction."""
    outcomes = _read_outcomes(spark, data_dir, "model_version")
    metrics_df = metrics.quality(outcomes, "fraud_probability", ["model_version"])
    return metrics_df.select(
        "model_version", "n_transactions", "n_fraud", *metrics.METRICS
    )


def fraud_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud, true positives, false negatives and false positives per categorical value."""
    return segments.segment_outcomes(
        read_transactions(spark, data_dir), read_predictions(spark, data_dir)
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positives at every possible decision threshold."""
    return metrics.compute_curve_points(
        _read_outcomes(spark, data_dir), "fraud_probability"
    )


def daily_scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scoring volume and flag rate per UTC day and model version."""
    return predictions.daily_summary(read_predictions(spark, data_dir))


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative histogram of all stored probabilities, with their count and sum."""
    return predictions.stored_histogram(read_predictions(spark, data_dir))


def repeated_prediction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions scored more than once and report whether their predictions conflict."""
    return predictions.find_repeated_predictions(read_predictions(spark, data_dir))


def scoring_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every known transaction id as scored, pending, lost on the topic or never stored."""
    return predictions.reconcile(
        read_transactions(spark, data_dir),
        decode_messages(spark, data_dir),
        read_predictions(spark, data_dir),
    )


def recent_scored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the last seven days of predictions to their transactions."""
    recent_df = predictions.get_recent_predictions(read_predictions(spark, data_dir))
    return predictions.join_transactions(recent_df, read_transactions(spark, data_dir))


def latest_scored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quick drift check's current sample: last week's 5,000 latest predictions."""
    recent_df = predictions.get_recent_predictions(read_predictions(spark, data_dir))
    return predictions.get_latest_with_transactions(
        recent_df, read_transactions(spark, data_dir)
    )


def baseline_first_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quick drift check's baseline sample: the 5,000 oldest transactions."""
    return predictions.get_oldest_transactions(read_transactions(spark, data_dir))


def _read_outcomes(spark: SparkSession, data_dir: str, *group_cols: str) -> DataFrame:
    return predictions.get_labelled_outcomes(
        read_transactions(spark, data_dir),
        read_predictions(spark, data_dir),
        group_cols,
    )
