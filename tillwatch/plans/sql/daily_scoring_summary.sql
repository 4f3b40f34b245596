SELECT (predicted_at AT TIME ZONE 'UTC')::DATE AS score_day, model_version,
       count(*) AS n_predictions, count(DISTINCT transaction_id) AS n_transactions,
       count(*) FILTER (predicted_fraud) AS n_flagged,
       100 * avg(predicted_fraud::INT) AS flagged_pct
FROM predictions
GROUP BY ALL
