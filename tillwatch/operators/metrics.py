"""Classification metrics from the label `actual_fraud`, a score and `predicted_fraud`.

MLlib's evaluator bins the scores and integrates precision with the trapezoidal rule. These metrics
are exact, treat tied scores as one threshold, and cover any number of groups in the same pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.values import ratio_or_zero, sum_or_zero
from tillwatch.operators.ordering import with_running_totals, split_into_ranges
from tillwatch.operators.reshape import create_local_df, explode_records

METRICS = (
    "roc_auc",
    "average_precision",
    "precision_score",
    "recall_score",
    "f1_score",
)
ROC_AUC_TOLERANCE = 0.002
AVERAGE_PRECISION_TOLERANCE = 0.01

_BINS_PER_LOGIT = 1024
_ESTIMATE_SCHEMA = (
    "n_transactions bigint, n_fraud bigint, roc_auc double, average_precision double"
)


def cumulative_counts_by_score(
    outcomes: DataFrame,
    score_col: Column | str,
    group_cols: Sequence[str] = (),
    *extra_aggs: Column,
) -> DataFrame:
    """Return true and false positive counts at or above each distinct score, per group."""
    counts = outcomes.withColumn(
        "score", F.col(score_col) if isinstance(score_col, str) else score_col
    )
    counts = counts.groupBy(*group_cols, "score").agg(
        F.count_if("actual_fraud").alias("fraud"),
        F.count_if(~F.col("actual_fraud")).alias("legitimate"),
        *extra_aggs,
    )
    bucketed = split_into_ranges(counts, "score")
    return with_running_totals(
        bucketed, group_cols, "score", ["fraud", "legitimate"]
    ).withColumns(
        {
            "true_positives": F.expr("fraud_total - fraud_upto + fraud"),
            "false_positives": F.expr(
                "legitimate_total - legitimate_upto + legitimate"
            ),
        }
    )


def compute_ranking_metrics(
    outcomes: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute row counts, ROC-AUC and average precision per group."""
    return (
        cumulative_counts_by_score(outcomes, score_col, group_cols)
        .groupBy(*group_cols)
        .agg(*_ranking_aggregates())
    )


def quality(
    outcomes: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute row counts and the five `METRICS` per group."""
    score_counts = cumulative_counts_by_score(
        outcomes,
        score_col,
        group_cols,
        F.expr("count_if(predicted_fraud) AS flagged"),
        F.expr("count_if(predicted_fraud AND actual_fraud) AS caught"),
    )
    class_scores = _class_scores(
        sum_or_zero("caught"), sum_or_zero("flagged"), sum_or_zero("fraud")
    )
    return score_counts.groupBy(*group_cols).agg(
        *_ranking_aggregates(),
        sum_or_zero("flagged").alias("n_flagged"),
        *(value.alias(name) for name, value in class_scores.items()),
    )


def estimate_ranking_metrics(outcomes: DataFrame, probability_col: str) -> DataFrame:
    """Estimate ROC-AUC and average precision from a fixed-size histogram, within their tolerances.

    Scores in the same bin are treated as ties. The histogram also bounds the error this can
    introduce; if either bound exceeds its tolerance, fall back to the exact computation.
    """
    odds = F.try_divide(F.col(probability_col), 1 - F.col(probability_col))
    logit = F.coalesce(
        F.log(odds), F.when(F.col(probability_col) > 0, 40.0).otherwise(-40.0)
    )
    score_bin = F.floor(F.greatest(logit, F.lit(-40.0)) * _BINS_PER_LOGIT)
    has_mixed_scores = (F.min(probability_col) < F.max(probability_col)).alias("mixed")
    best_precision = "true_positives / (true_positives + false_positives - legitimate)"
    worst_precision = (
        "1 - false_positives / (true_positives - fraud + 1 + false_positives)"
    )

    def error_bound(error_per_fraud_row: str) -> Column:
        return F.expr(
            f"sum(if(mixed AND fraud > 0, fraud / fraud_total * ({error_per_fraud_row}), 0))"
        )

    *estimate, max_auc_error, max_precision_error = (
        cumulative_counts_by_score(outcomes, score_bin, (), has_mixed_scores)
        .agg(
            *_ranking_aggregates(),
            error_bound("try_divide(legitimate, 2 * legitimate_total)"),
            error_bound(f"{best_precision} - {worst_precision}"),
        )
        .first()
    )
    if (max_auc_error or 0) > ROC_AUC_TOLERANCE or (
        max_precision_error or 0
    ) > AVERAGE_PRECISION_TOLERANCE:
        return compute_ranking_metrics(outcomes, probability_col)
    return create_local_df(outcomes.sparkSession, [estimate], _ESTIMATE_SCHEMA)


def compute_curve_points(outcomes: DataFrame, score_col: str) -> DataFrame:
    """Compute ROC and precision-recall curve points, using each distinct score as a threshold."""
    return cumulative_counts_by_score(outcomes, score_col).selectExpr(
        "score AS threshold",
        "true_positives",
        "false_positives",
        "true_positives / (true_positives + false_positives) AS precision_score",
        "try_divide(true_positives, fraud_total) AS recall_score",
        "try_divide(false_positives, legitimate_total) AS false_positive_rate",
    )


def confusion_counts(outcomes: DataFrame) -> DataFrame:
    """Return the confusion matrix, with one row per combination of actual and predicted label."""
    return outcomes.agg(
        explode_records(
            {
                "actual_fraud": F.lit(actual),
                "predicted_fraud": F.lit(predicted),
                "n_transactions": _count_matching(
                    actual_fraud=actual, predicted_fraud=predicted
                ),
            }
            for actual in (False, True)
            for predicted in (False, True)
        )
    )


def class_report(outcomes: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    class_counts = [
        F.struct(
            _count_matching(actual_fraud=label, predicted_fraud=label).alias("correct"),
            _count_matching(predicted_fraud=label).alias("decided"),
            _count_matching(actual_fraud=label).alias("support"),
        ).alias(name)
        for name, label in (("not_fraud", False), ("fraud", True))
    ]
    neg, pos = F.col("not_fraud"), F.col("fraud")
    neg_scores, pos_scores = (
        _class_scores(c.correct, c.decided, c.support) for c in (neg, pos)
    )
    n_rows = neg.support + pos.support

    def average_scores(neg_weight: Column, pos_weight: Column) -> dict[str, Column]:
        return {
            name: ratio_or_zero(
                neg_scores[name] * neg_weight + pos_scores[name] * pos_weight,
                neg_weight + pos_weight,
            )
            for name in neg_scores
        }

    accuracy = dict.fromkeys(neg_scores, F.lit(None).cast("double"))
    accuracy["f1_score"] = ratio_or_zero(neg.correct + pos.correct, n_rows)
    report = [
        ("not_fraud", neg_scores, neg.support),
        ("fraud", pos_scores, pos.support),
        ("accuracy", accuracy, n_rows),
        ("macro_avg", average_scores(F.lit(1), F.lit(1)), n_rows),
        ("weighted_avg", average_scores(neg.support, pos.support), n_rows),
    ]
    return outcomes.agg(*class_counts).select(
        explode_records(
            {"report_row": F.lit(name), **scores, "support": n}
            for name, scores, n in report
        )
    )


def _count_matching(**conditions: bool) -> Column:
    return F.expr(
        f"count_if({' AND '.join(f'{name} = {v}' for name, v in conditions.items())})"
    )


def _class_scores(
    n_correct: Column, n_predicted: Column, support: Column
) -> dict[str, Column]:
    return {
        "precision_score": ratio_or_zero(n_correct, n_predicted),
        "recall_score": ratio_or_zero(n_correct, support),
        "f1_score": ratio_or_zero(2 * n_correct, n_predicted + support),
    }


def _ranking_aggregates() -> list[Column]:
    """Build aggregates over `cumulative_counts_by_score`. Pair counts use decimals to avoid overflow."""
    n_fraud = sum_or_zero("fraud")
    n_legitimate = sum_or_zero("legitimate")
    twice_u_statistic = F.expr(
        "sum(cast(fraud AS decimal(18)) * cast(2 * legitimate_upto - legitimate AS decimal(19)))"
    )
    precision_sum = F.expr(
        "sum(fraud * try_divide(true_positives, true_positives + false_positives))"
    )
    return [
        (n_fraud + n_legitimate).alias("n_transactions"),
        n_fraud.alias("n_fraud"),
        F.try_divide(
            twice_u_statistic.cast("double"), 2.0 * n_fraud * n_legitimate
        ).alias("roc_auc"),
        F.try_divide(precision_sum, n_fraud).alias("average_precision"),
    ]
