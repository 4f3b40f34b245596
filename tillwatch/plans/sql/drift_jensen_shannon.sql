WITH current_values AS $weekly_values,
movers AS (
    SELECT feature, x FROM $shares
    QUALIFY abs(p - q) >= max(abs(p - q)) OVER (PARTITION BY feature) - 1e-12
)
SELECT feature, n_baseline, n_current, js_distance, coalesce(js_distance >= 0.1, false) AS drifted,
       min(x) AS top_category
FROM $distances LEFT JOIN movers USING (feature)
WHERE NOT continuous
GROUP BY ALL
