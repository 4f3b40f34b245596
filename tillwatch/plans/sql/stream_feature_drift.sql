WITH current_values AS MATERIALIZED (
    SELECT (sent_at AT TIME ZONE 'UTC')::DATE AS period, feature, f[place] AS x
    FROM $messages, $features
    WHERE reason ISNULL AND NOT continuous
)
SELECT period AS sent_day, feature, n_current, js_distance,
       coalesce(js_distance >= 0.1, false) AS drifted
FROM $distances
