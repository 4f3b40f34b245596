SELECT request_id, if(id ISNULL, 422, 200) AS status_code, fraud_probability,
       predicted_fraud AS is_fraud, threshold
FROM api_requests LEFT JOIN $scored_requests ON id = request_id
