WITH classes AS (
    SELECT fraud, count(*) AS n, (15 * n + 50) // 100 AS held FROM $transactions GROUP BY fraud
),
sizes AS (
    SELECT split, fraud, whole * n + parts * held AS size
    FROM (
        VALUES ('train', 1, -2), ('validation', 0, 1), ('test', 0, 1), ('train_validation', 1, -1)
    ) AS splits (split, whole, parts)
    LEFT JOIN classes ON true
)
SELECT split, coalesce(sum(size), 0)::BIGINT AS n_rows,
       coalesce(sum(size) FILTER (fraud), 0)::BIGINT AS n_fraud,
       n_fraud / nullif(n_rows, 0) AS fraud_rate,
       (n_rows - n_fraud) / nullif(n_fraud, 0) AS class_weight
FROM sizes GROUP BY split
