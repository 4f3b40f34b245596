SELECT coalesce(fresh.id, transaction_id) AS transaction_id,
       CASE WHEN held.id ISNULL THEN 'inserted' WHEN fresh.id ISNULL THEN 'kept' ELSE 'updated' END
           AS action,
       coalesce(fresh.fraud_probability, held.fraud_probability) AS fraud_probability,
       coalesce(fresh.predicted_fraud, held.predicted_fraud) AS predicted_fraud,
       coalesce(fresh.threshold, held.threshold) AS threshold,
       coalesce(fresh.model_version, held.model_version) AS model_version,
       held.fraud_probability AS previous_probability,
       coalesce(fresh.predicted_fraud <> held.predicted_fraud, false) AS decision_changed
FROM $latest_predictions AS held
FULL JOIN $scored_transactions AS fresh ON fresh.id = transaction_id
