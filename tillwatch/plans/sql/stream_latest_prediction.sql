SELECT transaction_id, id AS prediction_id, * EXCLUDE (id, transaction_id) FROM $latest_predictions
