WITH ranked AS (
    SELECT input_name, nullif(corr(x[place], fraud::INT), 'NaN') AS correlation,
           row_number() OVER (ORDER BY correlation DESC NULLS LAST, place)::INT AS rank_no
    FROM $inputs LEFT JOIN $explored_inputs ON true
    GROUP BY input_name, place
),
texts AS (SELECT *, if(rank_no <= 5, printf('%.4f', correlation), NULL) AS top_text FROM ranked)
SELECT *, if(top_text ISNULL, NULL, row_number() OVER by_text)::INT AS top_text_rank
FROM texts
WINDOW by_text AS (ORDER BY top_text DESC NULLS LAST, rank_no)
