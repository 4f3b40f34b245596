-- The chi-square test of every feature of `current_values`.
WITH statistics AS (
    SELECT feature, continuous, n_baseline, n_current,
           sum(pow(b - p * n_current, 2) / nullif(p * n_current, 0)) AS chi_square,
           if(chi_square ISNULL, NULL, count(x) - 1)::INT AS degrees_of_freedom
    FROM $shares
    GROUP BY feature, continuous, n_baseline, n_current
)
FROM $with_p_value
