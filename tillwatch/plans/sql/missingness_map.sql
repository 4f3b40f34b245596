WITH banded AS (
    SELECT *, (100 * (row_number() OVER (ORDER BY id) - 1) // count(*) OVER ())::INT AS band
    FROM $transactions
)
SELECT band, feature, min(id) AS first_id, max(id) AS last_id, count(*) AS n_rows,
       count(*) FILTER (f[place] ISNULL) AS n_missing
FROM banded, $features
GROUP BY ALL
