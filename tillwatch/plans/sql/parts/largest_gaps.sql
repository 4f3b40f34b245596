-- The Kolmogorov-Smirnov test of every feature of `current_values`.
SELECT *, if(z < 0.05, 1, list_sum([
    2 * pow(-1, k - 1) * exp(-2 * k * k * z * z) FOR k IN range(1, 200)
])) AS p_value
FROM (
    SELECT feature, continuous, n_baseline, n_current, max(gap) AS ks_statistic,
           ks_statistic * sqrt(n_baseline * n_current / nullif(n_baseline + n_current, 0)) AS z
    FROM $shares
    GROUP BY feature, continuous, n_baseline, n_current
)
