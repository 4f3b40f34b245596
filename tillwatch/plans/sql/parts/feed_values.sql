-- Adds the number `x` that each `text` of `texts` spells, and whether it is junk.
SELECT *, x ISNULL AND word NOT IN ('', 'null', 'na', 'n/a', 'nan', 'infinity', '-infinity') AS junk
FROM (
    SELECT *, lower(trim(text, ' ')) AS word, CASE
        WHEN word IN ('true', 'false') THEN (word = 'true')::INT
        WHEN regexp_full_match(word, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(word AS DOUBLE)) THEN TRY_CAST(word AS DOUBLE)
    END AS x
    FROM texts
)
