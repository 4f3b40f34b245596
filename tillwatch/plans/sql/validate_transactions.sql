WITH checked AS (
    SELECT id, feature || CASE
        WHEN x ISNULL THEN ':missing'
        WHEN x < low OR x > high THEN ':out_of_range'
        WHEN feature = 'velocity_score' AND x = -1 THEN ':zero_divisor'
    END AS reason
    FROM $feature_values WHERE id NOTNULL
)
SELECT id, count(reason) = 0 AS is_valid,
       coalesce(list(reason ORDER BY reason) FILTER (reason NOTNULL), []) AS reasons
FROM checked GROUP BY id
