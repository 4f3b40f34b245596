SELECT predicted_fraud, count(*) AS n_predictions FROM predictions GROUP BY ALL
