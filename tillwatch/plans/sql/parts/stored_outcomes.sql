SELECT fraud, predicted_fraud, fraud_probability
FROM $latest_predictions JOIN $transactions AS t ON t.id = transaction_id
