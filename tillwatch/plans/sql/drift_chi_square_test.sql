WITH current_values AS $weekly_values
SELECT * EXCLUDE continuous, coalesce(p_value < 0.05, false) AS drifted
FROM $category_fits
WHERE NOT continuous
