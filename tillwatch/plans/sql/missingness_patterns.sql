WITH numeric AS (
    SELECT * EXCLUDE (id, is_weekend, is_first_transaction, is_fraud) FROM $stored_transactions
)
SELECT array_to_string([(x ISNULL)::INT FOR x IN f], '') AS pattern, count(*) AS n_rows,
       avg(COLUMNS(* EXCLUDE f)) AS "mean_\0"
FROM (SELECT *, list_value(*COLUMNS(*)) AS f FROM numeric)
GROUP BY pattern
