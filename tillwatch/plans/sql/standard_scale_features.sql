WITH scaled AS (
    SELECT id, place, CASE
        WHEN NOT continuous THEN x[place]
        WHEN min(x[place]) OVER whole = max(x[place]) OVER whole THEN 0
        ELSE (x[place] - avg(x[place]) OVER whole) / stddev_pop(x[place]) OVER whole
    END AS value
    FROM $training_inputs, $features
    WINDOW whole AS (PARTITION BY place)
)
SELECT id, z[1] AS transaction_amount, z[2] AS customer_age, z[3] AS distance_from_home,
       z[4] AS network_quality, z[5] AS prev_transactions, z[6] AS velocity_score,
       z[7] AS hour_of_day, z[8] AS device_type, z[9] AS num_items, z[10] AS store_type,
       z[11] AS is_weekend, z[12] AS is_first_transaction
FROM (SELECT id, list(value ORDER BY place) AS z FROM scaled GROUP BY id)
