-- The sixteen model inputs in model order.
SELECT unnest(names) AS input_name, generate_subscripts(names, 1) AS place
FROM (
    SELECT [
        'transaction_amount', 'customer_age', 'distance_from_home', 'network_quality',
        'prev_transactions', 'velocity_score', 'hour_of_day', 'device_type', 'num_items',
        'store_type', 'is_weekend', 'is_first_transaction',
        'amount_per_item', 'high_amount', 'distance_velocity_ratio', 'is_young'
    ] AS names
)
