-- The pooled z-test of the share of ones in every feature of `current_values`.
WITH pooled AS (
    SELECT feature, flag, n_baseline, n_current,
           sum(p * (x = 1)::INT) AS baseline_share, sum(q * (x = 1)::INT) AS current_share,
           sum((a + b) * (x = 1)::INT) / sum(a + b) AS s
    FROM $shares GROUP BY ALL
),
statistics AS (
    SELECT *, (current_share - baseline_share)
               / if(s IN (0, 1), 1, sqrt(s * (1 - s) * (1 / n_baseline + 1 / n_current)))
               AS z_score,
           z_score * z_score AS chi_square, 1 AS degrees_of_freedom
    FROM pooled
)
FROM $with_p_value
