WITH subjects AS $transactions, models AS $live_model,
outcomes AS (
    SELECT tree_id AS subject, fraud,
           base_margin + sum(leaf_value) OVER (PARTITION BY id ORDER BY tree_id) AS score,
           score >= 0 AS flagged
    FROM $leaves_reached JOIN subjects USING (id) JOIN models USING (version_no)
)
SELECT row_number() OVER (ORDER BY tree_id)::INT AS n_trees, roc_auc, average_precision,
       coalesce(n_flagged, 0) AS n_flagged
FROM model_trees JOIN models USING (version_no) LEFT JOIN $quality ON subject = tree_id
