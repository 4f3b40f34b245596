WITH current_values AS $weekly_values,
chosen AS (
    SELECT feature, CASE
        WHEN feature IN ('is_weekend', 'is_first_transaction') THEN 'proportion'
        WHEN feature IN ('hour_of_day', 'device_type', 'num_items', 'store_type') THEN 'chi_square'
        ELSE 'kolmogorov_smirnov'
    END AS drift_method
    FROM $feature_values GROUP BY feature
),
tests AS (
    SELECT 'kolmogorov_smirnov' AS drift_method, * FROM $largest_gaps
    UNION ALL BY NAME SELECT 'proportion' AS drift_method, * FROM $proportions
    UNION ALL BY NAME SELECT 'chi_square' AS drift_method, * FROM $category_fits
)
SELECT feature, n_baseline, n_current, drift_method, p_value,
       coalesce(p_value < 0.05, false) AS drifted
FROM chosen JOIN tests USING (feature, drift_method)
