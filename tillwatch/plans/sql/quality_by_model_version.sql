WITH outcomes AS (
    SELECT model_version AS subject, fraud, fraud_probability AS score, predicted_fraud AS flagged
    FROM predictions AS p JOIN $transactions AS t ON t.id = transaction_id
    QUALIFY 1 = row_number() OVER (
        PARTITION BY model_version, transaction_id ORDER BY predicted_at DESC NULLS LAST, p.id DESC
    )
)
SELECT subject AS model_version, * EXCLUDE (subject, n_flagged) FROM $quality
