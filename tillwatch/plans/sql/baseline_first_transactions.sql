SELECT row_number() OVER (ORDER BY id)::INT AS rank_no, *
FROM $stored_transactions
QUALIFY rank_no <= 5000
