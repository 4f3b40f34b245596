-- The leaf that each of the `subjects`, by its `id`, reaches in each tree of the `models`.
WITH RECURSIVE unfilled AS (SELECT id, f, version_no, fill_values FROM subjects, models),
inputs AS MATERIALIZED (SELECT id, version_no, x FROM $with_inputs),
nodes AS MATERIALIZED (
    FROM (
        SELECT tree_id, generate_subscripts(left_nodes, 1) - 1 AS node,
               unnest(split_inputs) AS input_name, unnest(split_values) AS split_value,
               unnest(left_nodes) AS left_node, unnest(right_nodes) AS right_node,
               unnest(missing_left) AS missing_left, unnest(leaf_values) AS leaf_value
        FROM model_trees
    ) LEFT JOIN $inputs USING (input_name)
),
walk AS (
    SELECT id, version_no, tree_id, 0 AS node FROM inputs JOIN model_trees USING (version_no)
    UNION ALL
    SELECT id, version_no, tree_id,
           if(coalesce(x[place] < split_value, missing_left), left_node, right_node)
    FROM walk JOIN nodes USING (tree_id, node) JOIN inputs USING (id, version_no)
    WHERE left_node <> -1
)
SELECT id, version_no, tree_id, leaf_value
FROM walk JOIN nodes USING (tree_id, node)
WHERE left_node = -1
