WITH baseline AS (SELECT count(*) AS n, count(*) FILTER (fraud) AS n_fraud FROM $transactions),
recent AS (
    SELECT count(*) AS m, count(*) FILTER (predicted_fraud) AS n_flagged
    FROM $recent_scored_transactions
),
verdicts AS (SELECT count(*) FILTER (drifted) AS k FROM $drift_by_feature)
SELECT (SELECT max(predicted_at) FROM predictions) AS check_date, k >= 6 AS data_drift_detected,
       round(k / 12, 4) AS drift_share, k::INT AS n_drifted_columns,
       10 * abs(n_flagged * n - n_fraud * m) > n * m AS prediction_drift_detected,
       (20000 * n_fraud + n) // (2 * n) / 10000 AS reference_fraud_rate,
       (20000 * n_flagged + m) // (2 * m) / 10000 AS current_fraud_rate,
       data_drift_detected OR prediction_drift_detected AS needs_retrain
FROM baseline, recent, verdicts
WHERE m > 0
