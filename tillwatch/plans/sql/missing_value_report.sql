SELECT column_name, n_rows - n_present AS n_missing, 100 * n_missing / n_rows AS missing_pct,
       row_number() OVER (ORDER BY n_present, ordinal)::INT AS rank_no
FROM $column_profile
WHERE n_present < n_rows
