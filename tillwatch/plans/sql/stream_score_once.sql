SELECT transaction_id, topic_partition, topic_offset,
       fraud_probability, predicted_fraud, threshold, model_version
FROM $scored_messages
WHERE transaction_id NOT IN (SELECT transaction_id FROM predictions)
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id ORDER BY sent_at, topic_partition, topic_offset
)
