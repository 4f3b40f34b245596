WITH staged AS (
    WITH subjects AS $transactions,
    models AS (FROM model_versions WHERE stage = 'Staging' ORDER BY version_no DESC LIMIT 1)
    SELECT id, p AS staging, predicted_fraud AS staging_flag FROM $scores
),
paired AS (
    SELECT staged.*, fraud, p AS live, predicted_fraud AS live_flag
    FROM $scored_transactions JOIN staged USING (id)
)
SELECT live_flag, staging_flag, count(id) AS n_transactions, count(id) FILTER (fraud) AS n_fraud,
       avg(live) AS mean_live_probability, avg(staging) AS mean_staging_probability,
       max(abs(live - staging)) AS max_abs_difference
FROM (FROM (VALUES (false), (true)) AS a (live_flag), (VALUES (false), (true)) AS b (staging_flag))
LEFT JOIN paired USING (live_flag, staging_flag)
GROUP BY ALL
