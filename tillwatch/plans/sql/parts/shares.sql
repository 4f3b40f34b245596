-- Per period of `current_values`, feature and value: its share `p` of the baseline and `q` of the
-- period, the gap between the distribution functions, and the step to the next value.
WITH baseline AS (SELECT feature, x, count(x) AS a FROM $feature_values GROUP BY ALL),
counts AS (
    SELECT period, feature, x, sum(a)::BIGINT AS a, sum(b)::BIGINT AS b
    FROM (
        SELECT period, feature, x, a, 0 AS b
        FROM baseline JOIN (SELECT DISTINCT period, feature FROM current_values) USING (feature)
        UNION ALL
        SELECT period, feature, x, 0, (x NOTNULL)::INT FROM current_values
    )
    GROUP BY ALL
),
totals AS (
    SELECT *, (sum(a) OVER whole)::BIGINT AS n_baseline, (sum(b) OVER whole)::BIGINT AS n_current,
           sum(a) OVER rising AS a_so_far, sum(b) OVER rising AS b_so_far,
           lead(x) OVER rising - x AS step
    FROM counts
    WINDOW whole AS (PARTITION BY period, feature),
           rising AS (PARTITION BY period, feature ORDER BY x)
)
SELECT *, a / nullif(n_baseline, 0) AS p, b / nullif(n_current, 0) AS q,
       abs(a_so_far / nullif(n_baseline, 0) - b_so_far / nullif(n_current, 0)) AS gap
FROM totals JOIN $features USING (feature)
