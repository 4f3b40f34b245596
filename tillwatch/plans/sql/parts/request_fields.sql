-- One row per request and feature, with its problem if it has one.
WITH documents AS (SELECT request_id AS id, body AS document FROM api_requests)
SELECT *, CASE
    WHEN text ISNULL THEN 'absent'
    WHEN x ISNULL THEN 'not_a_number'
    WHEN x < low THEN 'too_small'
    WHEN x > high THEN 'too_large'
END AS problem
FROM $json_features
