-- Model inputs, with the basket size filled by its median too.
WITH fills AS (
    SELECT list(if(quantity, median, most_frequent) ORDER BY place) AS fill_values
    FROM $fill_values
),
unfilled AS (FROM $transactions, fills)
FROM $with_inputs
