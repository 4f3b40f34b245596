WITH subjects AS $transactions, models AS (FROM model_versions),
outcomes AS (
    SELECT version_no AS subject, fraud, p AS score, predicted_fraud AS flagged FROM $scores
)
SELECT version_no, stage, version_no IN (SELECT version_no FROM $live_model) AS is_live,
       roc_auc, average_precision, coalesce(precision_score, 0) AS precision_score,
       coalesce(recall_score, 0) AS recall_score, coalesce(f1_score, 0) AS f1_score
FROM model_versions LEFT JOIN $quality ON subject = version_no
