SELECT p.id AS prediction_id, predicted_at, fraud_probability, predicted_fraud, transaction_id,
       t.* EXCLUDE id
FROM predictions AS p JOIN $stored_transactions AS t ON t.id = transaction_id
WHERE predicted_at >= (SELECT max(predicted_at) - INTERVAL 168 HOURS FROM predictions)
