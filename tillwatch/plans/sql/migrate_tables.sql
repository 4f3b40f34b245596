SELECT table_name, column_name, ordinal, data_type,
       column_name IN ('id', 'is_fraud', 'data_drift_detected')
           OR table_name = 'predictions' AND column_name <> 'predicted_at' AS required,
       count(text) AS n_values
FROM $core_cells
GROUP BY ALL
