SELECT a.input_name AS input_a, b.input_name AS input_b, count(x[a.place] * x[b.place]) AS n_pairs,
       nullif(corr(x[a.place], x[b.place]), 'NaN') AS correlation
FROM $inputs AS a JOIN $inputs AS b ON true LEFT JOIN $explored_inputs ON true
GROUP BY ALL
