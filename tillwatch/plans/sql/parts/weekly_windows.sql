-- Every day of the prediction log beside the predictions of stored transactions in its last week.
WITH dated AS (SELECT *, (predicted_at AT TIME ZONE 'UTC')::DATE AS day FROM predictions),
days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS check_day FROM dated
)
SELECT check_day, transaction_id, predicted_fraud
FROM days
LEFT JOIN (FROM dated WHERE transaction_id IN (SELECT id FROM raw_transactions))
    ON day BETWEEN check_day - 6 AND check_day
