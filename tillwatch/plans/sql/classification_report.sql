WITH classes AS (
    SELECT report_row, count(*) FILTER (fraud = wanted) AS support,
           coalesce(avg((fraud = wanted)::INT) FILTER (predicted_fraud = wanted), 0) AS p,
           coalesce(avg((predicted_fraud = wanted)::INT) FILTER (fraud = wanted), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (VALUES ('not_fraud', false), ('fraud', true)) AS t (report_row, wanted)
    LEFT JOIN $stored_outcomes ON true
    GROUP BY report_row
),
weighted AS (SELECT *, coalesce(support / nullif(sum(support) OVER (), 0), 0) AS w FROM classes)
SELECT report_row, p AS precision_score, r AS recall_score, f AS f1_score, support FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, sum(w * r), sum(support)::BIGINT FROM weighted
UNION ALL SELECT 'macro_avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted_avg', sum(w * p), sum(w * r), sum(w * f), sum(support)::BIGINT FROM weighted
