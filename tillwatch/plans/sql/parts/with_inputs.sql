-- Adds the list `x` of model inputs to `unfilled` rows, which carry `f` and `fill_values`.
SELECT *, v || [
    v[1] / nullif(v[9] + 1, 0), (v[1] > 200)::INT, v[3] / nullif(v[6] + 1, 0), (v[2] < 25)::INT
] AS x
FROM (SELECT *, list_transform(f, lambda e, i: coalesce(e, fill_values[i])) AS v FROM unfilled)
