-- Each data line with the map `v` of its values, or the reason for rejecting it.
WITH split AS MATERIALIZED (
    SELECT *, if(
        regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))*'),
        [
            trim(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ' ')
            FOR field IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^",]*)', 1)
        ],
        []
    ) AS fields
    FROM csv_lines WHERE trim(line_text, ' ') <> ''
),
headers AS (
    SELECT file_name, fields AS names FROM split
    WHERE line_no = 1
      AND list_sort(fields) = (SELECT list_sort(list(feature) || ['is_fraud']) FROM $features)
),
lines AS (FROM split LEFT JOIN headers USING (file_name) WHERE line_no > 1 OR names ISNULL),
texts AS (
    SELECT file_name, line_no, unnest(names) AS name, unnest(fields) AS text
    FROM lines WHERE len(names) = len(fields)
),
checked AS (
    SELECT file_name, line_no, map(list(name), list(x)) AS v, bool_or(junk) AS has_junk,
    bool_or(CASE
        WHEN name IN ('is_weekend', 'is_first_transaction') THEN x NOT IN (0, 1)
        WHEN name IN ('num_items', 'device_type', 'store_type', 'is_fraud')
            THEN x <> floor(x) OR x NOT BETWEEN -2147483648 AND 2147483647
    END) AS has_bad_type
    FROM $feed_values GROUP BY ALL
)
SELECT file_name, line_no, line_text, v, CASE
    WHEN names ISNULL THEN 'bad_header'
    WHEN len(fields) <> 13 THEN 'field_count'
    WHEN has_junk THEN 'junk_value'
    WHEN has_bad_type THEN 'bad_type'
    WHEN v['is_fraud'] ISNULL THEN 'no_label'
END AS reason
FROM lines LEFT JOIN checked USING (file_name, line_no)
