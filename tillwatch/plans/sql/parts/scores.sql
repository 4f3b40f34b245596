-- Each of the `subjects` as scored by each of the `models`.
WITH sums AS (
    SELECT id, version_no, sum(leaf_value ORDER BY tree_id) AS leaves
    FROM $leaves_reached GROUP BY ALL
)
SELECT *, 1 / (1 + exp(-base_margin - coalesce(leaves, 0))) AS p,
       round(p, 4) AS fraud_probability, p >= 0.5 AS predicted_fraud,
       0.5::DOUBLE AS threshold, version_no::VARCHAR AS model_version
FROM (FROM subjects, models) LEFT JOIN sums USING (id, version_no)
