-- Each transaction with the list `f` of its features in model order.
SELECT id, is_fraud, is_fraud = 1 AS fraud, [
    transaction_amount, customer_age, distance_from_home, network_quality, prev_transactions,
    velocity_score, hour_of_day, device_type, num_items, store_type, is_weekend::INT,
    is_first_transaction::INT
]::DOUBLE[] AS f
FROM $stored_transactions
