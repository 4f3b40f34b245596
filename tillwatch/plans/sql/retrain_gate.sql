WITH dated AS (SELECT *, (check_date AT TIME ZONE 'UTC')::DATE AS day FROM drift_reports),
days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS check_day FROM dated
)
SELECT check_day, count(id) OVER (PARTITION BY check_day) AS n_reports, id AS report_id,
       coalesce(data_drift_detected OR prediction_drift_detected, false) AS needs_retrain
FROM days LEFT JOIN dated ON day = check_day
QUALIFY row_number() OVER (PARTITION BY check_day ORDER BY check_date DESC, id DESC) = 1
