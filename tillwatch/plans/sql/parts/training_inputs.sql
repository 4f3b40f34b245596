-- Model inputs, with the continuous features filled by their medians.
WITH fills AS (
    SELECT list(if(continuous, median, most_frequent) ORDER BY place) AS fill_values
    FROM $fill_values
),
unfilled AS (FROM $transactions, fills)
FROM $with_inputs
