SELECT id, x[1] AS transaction_amount, x[2] AS customer_age, x[3] AS distance_from_home,
       x[4] AS network_quality, x[5] AS prev_transactions, x[6] AS velocity_score,
       x[7] AS hour_of_day, x[8] AS device_type, x[9] AS num_items, x[10] AS store_type,
       x[11] AS is_weekend, x[12] AS is_first_transaction, x[13] AS amount_per_item,
       x[14] AS high_amount, x[15] AS distance_velocity_ratio, x[16] AS is_young,
       x AS input_vector, is_fraud
FROM $training_inputs
