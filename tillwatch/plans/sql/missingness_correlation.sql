SELECT a.feature AS feature_a, b.feature AS feature_b,
       count(id) FILTER (f[a.place] ISNULL AND f[b.place] ISNULL) AS n_both_missing,
       nullif(corr((f[a.place] ISNULL)::INT, (f[b.place] ISNULL)::INT), 'NaN') AS correlation
FROM $features AS a JOIN $features AS b ON true LEFT JOIN $transactions ON true
GROUP BY ALL
