WITH baseline AS (SELECT count(*) AS n, count(*) FILTER (fraud) AS n_fraud FROM $transactions),
weeks AS (
    SELECT check_day, count(transaction_id) AS m, count(*) FILTER (predicted_fraud) AS n_flagged
    FROM $weekly_windows GROUP BY ALL
)
SELECT check_day, m AS n_predictions, n_fraud / nullif(n, 0) AS reference_fraud_rate,
       n_flagged / nullif(m, 0) AS current_fraud_rate,
       abs(current_fraud_rate - reference_fraud_rate) AS drift_diff,
       10 * abs(n_flagged * n - n_fraud * m) > n * m AS prediction_drift_detected
FROM weeks, baseline
