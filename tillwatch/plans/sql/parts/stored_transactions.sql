-- Transactions in their stored types, with NaN and infinities as null.
SELECT * REPLACE (
    if(isfinite(transaction_amount), transaction_amount, NULL) AS transaction_amount,
    if(isfinite(hour_of_day), hour_of_day, NULL) AS hour_of_day,
    if(isfinite(customer_age), customer_age, NULL) AS customer_age,
    if(isfinite(prev_transactions), prev_transactions, NULL) AS prev_transactions,
    if(isfinite(distance_from_home), distance_from_home, NULL) AS distance_from_home,
    if(isfinite(network_quality), network_quality, NULL) AS network_quality,
    if(isfinite(velocity_score), velocity_score, NULL) AS velocity_score
)
FROM raw_transactions
