WITH stored AS (SELECT id AS transaction_id, is_fraud FROM raw_transactions),
sent AS (SELECT transaction_id, count(*) AS n FROM $decode_messages GROUP BY ALL),
scored AS (SELECT transaction_id, count(*) AS n FROM predictions GROUP BY ALL)
SELECT transaction_id, is_fraud NOTNULL AS is_stored, coalesce(sent.n, 0) AS n_messages,
       coalesce(scored.n, 0) AS n_predictions, CASE
           WHEN NOT is_stored THEN 'unknown'
           WHEN n_predictions > 0 THEN 'scored'
           WHEN n_messages > 0 THEN 'lost'
           ELSE 'waiting'
       END AS scoring_state
FROM stored FULL JOIN sent USING (transaction_id) FULL JOIN scored USING (transaction_id)
