WITH subjects AS $transactions, models AS $live_model FROM $scores
