WITH staging AS (FROM model_versions WHERE stage = 'Staging' ORDER BY version_no DESC LIMIT 1),
models AS (FROM staging UNION ALL FROM $live_model),
subjects AS MATERIALIZED (FROM $messages WHERE reason ISNULL)
SELECT topic_partition, topic_offset, transaction_id,
       fraud_probability, predicted_fraud, threshold, model_version
FROM $scores
WHERE (stage = 'Staging') = (sent_at >= (SELECT registered_at FROM staging))
