SELECT bucket, count(*) FILTER (p <= bound) AS cumulative_count,
       coalesce(sum(p), 0) AS probability_sum, count(*) FILTER (predicted_fraud) AS n_flagged,
       (SELECT count(*) FROM api_requests) - count(p) AS n_rejected
FROM $buckets LEFT JOIN $scored_requests ON true
GROUP BY bucket
