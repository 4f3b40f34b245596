SELECT row_number() OVER (ORDER BY predicted_at DESC, prediction_id DESC)::INT AS rank_no, *
FROM $recent_scored_transactions
QUALIFY rank_no <= 5000
