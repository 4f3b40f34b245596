SELECT *, count(*) OVER (PARTITION BY transaction_id) AS n_predictions
FROM predictions
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id ORDER BY predicted_at DESC NULLS LAST, id DESC
)
