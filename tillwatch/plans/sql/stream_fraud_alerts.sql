SELECT topic_partition, topic_offset, sent_at, transaction_id, fraud_probability,
       printf('FRAUD DETECTED id=%d proba=%.4f', transaction_id, fraud_probability) AS alert_text
FROM $scored_messages
WHERE predicted_fraud
