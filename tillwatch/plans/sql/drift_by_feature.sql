WITH current_values AS $weekly_values
SELECT feature, n_baseline, n_current,
       if(few_values, 'jensen_shannon', 'wasserstein') AS drift_method, score,
       coalesce(score >= 0.1, false) AS drifted
FROM $distances
