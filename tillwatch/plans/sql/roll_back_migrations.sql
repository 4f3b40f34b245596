WITH steps (step_no, revision, height) AS (
    VALUES (1, '002', 2), (2, '001', 1), (3, '001', 1), (4, '002', 2), (5, 'base', 0), (6, '002', 2)
),
sizes (table_name, added_at, n_given) AS (
    SELECT 'raw_transactions', 1, count(*) FROM raw_transactions
    UNION ALL SELECT 'predictions', 1, count(*) FROM predictions
    UNION ALL SELECT 'drift_reports', 2, count(*) FROM drift_reports
)
SELECT step_no, table_name, revision, height >= added_at AS table_exists,
       CASE WHEN min(height) OVER (ORDER BY step_no) >= added_at THEN n_given
            WHEN table_exists THEN 0 END AS n_rows
FROM steps, sizes
