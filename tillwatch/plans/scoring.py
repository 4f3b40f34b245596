"""Scoring, evaluation and explainability queries for registered models."""

import math

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.values import is_fraud
from tillwatch.jobs.scoring import answer_requests, rescore, score_backlog
from tillwatch.models import evaluation, explanation
from tillwatch.models.registry import STAGING, Registry
from tillwatch.models.scoring import (
    make_logistic_scorer,
    score_requests,
    score_with_function,
)
from tillwatch.operators.imputation import fit_fill_values
from tillwatch.operators.metrics import estimate_ranking_metrics
from tillwatch.operators.predictions import SCORE_COLUMNS, daily_requests
from tillwatch.schema import MODEL_TABLES
from tillwatch.sources.store import Store, read_table, read_transactions

# Manually chosen scorecard intercept and weights, in log-odds.
SCORECARD_INTERCEPT = -4.0
SCORECARD_WEIGHTS = {
    "transaction_amount": 0.01,
    "num_items": 0.1,
    "high_amount": 0.3,
    "is_young": 0.2,
}
# Whole amounts often give log-odds of exactly 0; the epsilon stops rounding from flipping results.
_SCORECARD_THRESHOLD = 1 / (1 + math.exp(1e-9))


def batch_score_unscored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the daily backlog of unscored transactions with the live model."""
    store = Store.working_copy(
        spark, data_dir, "raw_transactions", "predictions", *MODEL_TABLES
    )
    return score_backlog(store).select("transaction_id", *SCORE_COLUMNS)


def score_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a response to every scoring request: a probability and decision, or a rejection."""
    store = Store.working_copy(spark, data_dir, *MODEL_TABLES)
    return answer_requests(store, read_table(spark, data_dir, "api_requests"))


def daily_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scoring requests received, rejected and flagged per day."""
    live_model = _open_registry(spark, data_dir).load()
    return daily_requests(
        score_requests(read_table(spark, data_dir, "api_requests"), live_model)
    )


def rescore_and_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all transactions with the live model, then upsert and return the current scores."""
    store = Store.working_copy(
        spark, data_dir, "raw_transactions", "predictions", *MODEL_TABLES
    )
    return rescore(store)


def score_with_supplied_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all transactions with a linear scorecard in place of the tree model."""
    transactions = read_transactions(spark, data_dir)
    scored_df = score_with_function(
        transactions,
        make_logistic_scorer(SCORECARD_INTERCEPT, SCORECARD_WEIGHTS),
        fit_fill_values(transactions),
        _SCORECARD_THRESHOLD,
    )
    return scored_df.selectExpr(
        "id AS transaction_id", "probability", "predicted_fraud"
    )


def evaluate_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five quality metrics for every registered version over all transactions."""
    return evaluation.evaluate_versions(
        read_transactions(spark, data_dir), _open_registry(spark, data_dir)
    )


def compare_staging_with_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the staging and live models disagree, for review before a promotion."""
    registry = _open_registry(spark, data_dir)
    return evaluation.compare_decisions(
        read_transactions(spark, data_dir), registry.load(), registry.load(STAGING)
    )


def quality_by_boosting_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's ranking metrics per boosting round, to show where they plateau."""
    live_model = _open_registry(spark, data_dir).load()
    return evaluation.learning_curve(read_transactions(spark, data_dir), live_model)


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the live model's ROC-AUC and average precision from a histogram of its scores."""
    live_model = _open_registry(spark, data_dir).load()
    outcomes = read_transactions(spark, data_dir).select(
        is_fraud().alias("actual_fraud"), live_model.probability().alias("probability")
    )
    return estimate_ranking_metrics(outcomes, "probability")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the live model's ROC-AUC when each feature is permuted in turn."""
    live_model = _open_registry(spark, data_dir).load()
    return explanation.shuffle_importance(
        read_transactions(spark, data_dir), live_model
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose every transaction's score into the exact Shapley value of each input."""
    return explanation.explain(
        read_transactions(spark, data_dir), _open_registry(spark, data_dir).load()
    )


def attribution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the live model's inputs by mean absolute Shapley value over all transactions."""
    live_model = _open_registry(spark, data_dir).load()
    return explanation.rank_by_contribution(
        read_transactions(spark, data_dir), live_model
    )


def attribution_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input's range of Shapley values and whether high values raise the score."""
    live_model = _open_registry(spark, data_dir).load()
    return explanation.contribution_trends(
        read_transactions(spark, data_dir), live_model
    )


def flag_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three inputs that raised the score most, per transaction the live model flags."""
    live_model = _open_registry(spark, data_dir).load()
    return explanation.main_reasons(read_transactions(spark, data_dir), live_model)


def _open_registry(spark: SparkSession, data_dir: str) -> Registry:
    return Registry(Store.working_copy(spark, data_dir, *MODEL_TABLES))
