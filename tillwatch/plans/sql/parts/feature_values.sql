-- One row per transaction and feature, and an empty row per feature if there are none.
SELECT id, is_fraud, fraud, features.*, f[place] AS x
FROM $features AS features LEFT JOIN $transactions ON true
