SELECT feature, x + 0.0 AS feature_value, count(*) AS n_transactions,
       count(*) FILTER (fraud) AS n_fraud, n_fraud / n_transactions AS fraud_rate,
       count(predicted_fraud) AS n_scored,
       count(*) FILTER (fraud AND predicted_fraud) AS n_caught,
       count(*) FILTER (fraud AND NOT predicted_fraud) AS n_missed,
       count(*) FILTER (predicted_fraud AND NOT fraud) AS n_false_alarms
FROM $feature_values AS stored
LEFT JOIN $latest_predictions AS latest ON stored.id = latest.transaction_id
WHERE NOT continuous AND stored.id NOTNULL
GROUP BY feature, feature_value
