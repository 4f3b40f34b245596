WITH current_values AS $weekly_values
SELECT feature, n_baseline, n_current, ks_statistic, p_value,
       coalesce(p_value < 0.05, false) AS drifted
FROM $largest_gaps
WHERE continuous
