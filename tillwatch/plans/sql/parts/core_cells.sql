-- Every value of the core tables as text, and an empty row for each column of an empty table.
WITH declared AS (
    SELECT 'raw_transactions' AS table_name, row_number() OVER () AS ordinal, *
    FROM (DESCRIBE raw_transactions)
    UNION ALL SELECT 'predictions', row_number() OVER (), * FROM (DESCRIBE predictions)
    UNION ALL SELECT 'drift_reports', row_number() OVER (), * FROM (DESCRIBE drift_reports)
),
texts AS (
    SELECT 'raw_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM raw_transactions
    UNION ALL BY NAME SELECT 'predictions' AS table_name, COLUMNS(*)::VARCHAR FROM predictions
    UNION ALL BY NAME SELECT 'drift_reports' AS table_name, COLUMNS(*)::VARCHAR FROM drift_reports
),
cells AS (
    SELECT *, true AS is_row
    FROM texts UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
)
SELECT table_name, column_name, ordinal::INT AS ordinal, is_row, text, CASE column_type
    WHEN 'INTEGER' THEN 'int'
    WHEN 'VARCHAR' THEN 'string'
    ELSE split_part(lower(column_type), ' ', 1)
END AS data_type
FROM declared LEFT JOIN cells USING (table_name, column_name)
