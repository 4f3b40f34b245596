-- The twelve features, with their kind and their allowed range.
SELECT input_name AS feature, place, place <= 6 AS continuous, place >= 11 AS flag,
       place <= 6 OR input_name = 'num_items' AS quantity, low, high
FROM $inputs
LEFT JOIN (
    VALUES ('transaction_amount', 0, NULL), ('hour_of_day', 0, 23), ('is_weekend', 0, 1),
           ('num_items', 0, NULL), ('customer_age', 0, 120), ('prev_transactions', 0, NULL),
           ('distance_from_home', 0, NULL), ('network_quality', 0, 100),
           ('is_first_transaction', 0, 1)
) AS ranges (input_name, low, high) USING (input_name)
WHERE place <= 12
