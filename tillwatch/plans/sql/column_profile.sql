WITH cells AS (
    SELECT *, if(data_type = 'boolean', (text = 'true')::INT, TRY_CAST(text AS DOUBLE)) AS stored,
           if(isfinite(stored), stored, NULL) AS x
    FROM $core_cells WHERE table_name = 'raw_transactions'
)
SELECT column_name, ordinal, data_type, count(is_row) AS n_rows, count(x) AS n_present,
       avg(x) AS mean, bool_and(x = floor(x)) AS all_whole
FROM cells GROUP BY ALL
