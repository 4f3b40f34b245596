SELECT id, customer_age, is_fraud, count(*) OVER () AS n_underage
FROM $stored_transactions
WHERE customer_age <= 17
