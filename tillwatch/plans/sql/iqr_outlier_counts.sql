SELECT feature, q1, q3, lower_bound, upper_bound, count(*) FILTER (side = 'low') AS n_low,
       count(*) FILTER (side = 'high') AS n_high, count(side) AS n_outliers
FROM $fenced_values
GROUP BY ALL
