SELECT topic_partition, topic_offset, sent_at, reason, transaction_id, payload
FROM $messages
WHERE reason NOTNULL
