SELECT a.feature AS feature_a, b.feature AS feature_b, count(f[a.place] * f[b.place]) AS n_pairs,
       covar_samp(f[a.place], f[b.place]) AS covariance
FROM $features AS a JOIN $features AS b ON NOT (a.flag OR b.flag) LEFT JOIN $transactions ON true
GROUP BY ALL
