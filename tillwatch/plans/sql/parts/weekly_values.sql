-- The feature values of the last week's traffic, as one `period`.
SELECT 0 AS period, feature, x
FROM $recent_scored_transactions JOIN $feature_values ON id = transaction_id
UNION ALL
SELECT 0, feature, NULL FROM $features
