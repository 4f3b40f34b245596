SELECT DISTINCT fraud_probability AS threshold,
       count(*) FILTER (fraud) OVER flagged AS true_positives,
       count(*) FILTER (NOT fraud) OVER flagged AS false_positives,
       true_positives / count(*) OVER flagged AS precision_score,
       true_positives / nullif(count(*) FILTER (fraud) OVER (), 0) AS recall_score,
       false_positives / nullif(count(*) FILTER (NOT fraud) OVER (), 0) AS false_positive_rate
FROM $stored_outcomes
WINDOW flagged AS (ORDER BY fraud_probability DESC)
