SELECT (SELECT coalesce(max(id), 0) FROM raw_transactions)
           + row_number() OVER (ORDER BY file_name, line_no) AS id,
       v['transaction_amount'] AS transaction_amount, v['hour_of_day'] AS hour_of_day,
       v['is_weekend'] = 1 AS is_weekend, v['num_items']::INT AS num_items,
       v['customer_age'] AS customer_age, v['prev_transactions'] AS prev_transactions,
       v['distance_from_home'] AS distance_from_home, v['device_type']::INT AS device_type,
       v['network_quality'] AS network_quality,
       v['is_first_transaction'] = 1 AS is_first_transaction, v['store_type']::INT AS store_type,
       v['velocity_score'] AS velocity_score, v['is_fraud']::INT AS is_fraud, file_name, line_no
FROM $csv_rows
WHERE reason ISNULL
