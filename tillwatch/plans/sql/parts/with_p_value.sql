-- Adds the upper chi-square tail to `statistics`, by the series of the lower incomplete gamma.
SELECT * EXCLUDE (h, k), CASE
    WHEN h = 0 OR k = 0 THEN 1
    WHEN h > 2 * k + 100 THEN 0
    ELSE 1 - list_sum([
        exp((k + n) * ln(h) - h - lgamma(k + n + 1)) FOR n IN range(2 * h::INT + 100)
    ])
END AS p_value
FROM (SELECT *, chi_square / 2 AS h, degrees_of_freedom / 2 AS k FROM statistics)
