SELECT id AS transaction_id, 1 / (1 + exp(-z)) AS probability, z >= -1e-9 AS predicted_fraud
FROM (
    SELECT id, -4 + 0.01 * x[1] + 0.1 * x[9] + 0.3 * x[14] + 0.2 * x[16] AS z FROM $training_inputs
)
