WITH cells AS $feature_values,
quartiles AS (
    SELECT feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM cells GROUP BY ALL
)
SELECT feature, count(id) AS n_rows, n_rows - count(x) AS n_missing,
       100 * n_missing / nullif(n_rows, 0) AS missing_pct, avg(x) AS mean,
       q1, quantile_cont(x, 0.5) AS median, q3,
       count(*) FILTER (greatest(q1 - x, x - q3) > 1.5 * (q3 - q1) + 1e-9) AS n_outliers,
       nullif(corr(x, fraud::INT), 'NaN') AS label_correlation
FROM cells JOIN quartiles USING (feature)
GROUP BY feature, q1, q3
