SELECT bucket, count(*) FILTER (fraud_probability <= bound) AS cumulative_count,
       count(id) AS total_count, coalesce(sum(fraud_probability), 0) AS probability_sum
FROM $buckets LEFT JOIN predictions ON true
GROUP BY ALL
