SELECT transaction_id, count(*) AS n_predictions, count(DISTINCT model_version) AS n_versions,
       min(predicted_at) AS first_at, max(predicted_at) AS last_at,
       min(fraud_probability) AS min_probability, max(fraud_probability) AS max_probability,
       count(DISTINCT predicted_fraud) = 2 AS decisions_differ,
       first(id ORDER BY predicted_at DESC NULLS LAST, id DESC) AS keep_id
FROM predictions
GROUP BY transaction_id
HAVING count(*) >= 2
