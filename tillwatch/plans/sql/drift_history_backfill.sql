WITH current_values AS (
    SELECT check_day AS period, feature, f[place] AS x
    FROM $weekly_windows LEFT JOIN $transactions ON id = transaction_id, $features
)
SELECT period AS check_day, feature, n_current, score, coalesce(score >= 0.1, false) AS drifted,
       count(*) FILTER (score >= 0.1) OVER (PARTITION BY period) >= 6 AS data_drift_detected
FROM $distances
