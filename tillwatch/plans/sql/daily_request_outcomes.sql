SELECT (received_at AT TIME ZONE 'UTC')::DATE AS request_day, count(*) AS n_requests,
       count(*) - count(id) AS n_rejected, count(*) FILTER (predicted_fraud) AS n_flagged,
       avg(p) AS mean_probability
FROM api_requests LEFT JOIN $scored_requests ON id = request_id
GROUP BY ALL
