WITH subjects AS MATERIALIZED (
    SELECT id, list(x ORDER BY place) AS f
    FROM $request_fields GROUP BY id HAVING count(problem) = 0
),
models AS $live_model
FROM $scores
