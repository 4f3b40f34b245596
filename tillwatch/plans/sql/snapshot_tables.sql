SELECT table_name, column_name, count(is_row) AS n_rows, n_rows - count(text) AS n_nulls,
       count(DISTINCT if(data_type = 'double' AND text IN ('-0.0', '-nan'), text[2:], text))
           AS n_distinct
FROM $core_cells
GROUP BY table_name, column_name
