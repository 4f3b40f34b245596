-- Both candidates for each feature's fill value.
WITH counts AS (SELECT feature, x, count(*) AS n FROM $feature_values WHERE x NOTNULL GROUP BY ALL),
modes AS (SELECT feature, first(x ORDER BY n DESC, x) AS most_frequent FROM counts GROUP BY ALL)
SELECT feature, place, continuous, quantity, most_frequent,
       quantile_cont(x, 0.5) AS median, count(id) - count(x) AS n_missing
FROM $feature_values LEFT JOIN modes USING (feature)
GROUP BY ALL
