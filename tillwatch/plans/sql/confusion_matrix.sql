SELECT fraud AS actual_fraud, predicted_fraud, count(fraud_probability) AS n_transactions
FROM (FROM (VALUES (false), (true)) AS a (fraud), (VALUES (false), (true)) AS b (predicted_fraud))
LEFT JOIN $stored_outcomes USING (fraud, predicted_fraud)
GROUP BY ALL
