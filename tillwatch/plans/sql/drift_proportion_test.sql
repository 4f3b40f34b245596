WITH current_values AS $weekly_values
SELECT feature, n_baseline, n_current, baseline_share, current_share, z_score, p_value,
       coalesce(p_value < 0.05, false) AS drifted
FROM $proportions
WHERE flag
