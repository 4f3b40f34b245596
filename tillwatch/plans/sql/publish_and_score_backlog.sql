SELECT t.id AS transaction_id, greatest(count(p.id), 1) AS n_predictions,
       count(p.id) = 0 AS newly_scored, added.fraud_probability, added.predicted_fraud
FROM raw_transactions AS t
LEFT JOIN predictions AS p ON p.transaction_id = t.id
LEFT JOIN $batch_score_unscored AS added ON added.transaction_id = t.id
GROUP BY ALL
