-- Both distances per period of `current_values` and feature, and the one that applies as `score`.
WITH deviations AS (SELECT feature, stddev_pop(x) AS deviation FROM $feature_values GROUP BY ALL),
terms AS (
    SELECT *, if(p > 0, p * ln(2 * p / (p + q)), 0) + if(q > 0, q * ln(2 * q / (p + q)), 0) AS term
    FROM $shares JOIN deviations USING (feature)
),
measured AS (
    SELECT period, feature, continuous, n_baseline, n_current, count(x) <= 5 AS few_values,
           sqrt(abs(sum(term) FILTER (p + q NOTNULL)) / 2) AS js_distance,
           sum(gap * coalesce(step, 0)) / greatest(max(deviation), 0.001) AS wasserstein
    FROM terms GROUP BY ALL
)
SELECT *, if(few_values, js_distance, wasserstein) AS score FROM measured
