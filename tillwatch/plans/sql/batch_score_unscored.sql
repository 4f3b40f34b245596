WITH subjects AS (FROM $transactions WHERE id NOT IN (SELECT transaction_id FROM predictions)),
models AS $live_model
SELECT id AS transaction_id, fraud_probability, predicted_fraud, threshold, model_version
FROM $scores
