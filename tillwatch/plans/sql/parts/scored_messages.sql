WITH subjects AS MATERIALIZED (FROM $messages WHERE reason ISNULL), models AS $live_model
FROM $scores
