SELECT topic_partition, topic_offset, transaction_id,
       fraud_probability, predicted_fraud, threshold, model_version
FROM $scored_messages
