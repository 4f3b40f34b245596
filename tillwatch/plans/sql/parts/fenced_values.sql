-- The median-filled quantities beside their outlier bounds.
WITH filled AS (
    SELECT id, is_fraud, feature, coalesce(x, median) AS x
    FROM $feature_values JOIN $fill_values USING (feature, quantity)
    WHERE quantity
),
fences AS (
    SELECT feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM filled GROUP BY feature
)
SELECT *, CASE WHEN x < lower_bound - 1e-9 THEN 'low' WHEN x > upper_bound + 1e-9 THEN 'high' END
       AS side
FROM filled JOIN fences USING (feature)
