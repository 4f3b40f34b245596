SELECT topic_partition, topic_offset, sent_at, transaction_id,
       f[1] AS transaction_amount, f[2] AS customer_age, f[3] AS distance_from_home,
       f[4] AS network_quality, f[5] AS prev_transactions, f[6] AS velocity_score,
       f[7] AS hour_of_day, f[8] AS device_type, f[9] AS num_items, f[10] AS store_type,
       f[11] AS is_weekend, f[12] AS is_first_transaction
FROM $messages
WHERE reason ISNULL
