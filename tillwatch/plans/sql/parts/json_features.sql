-- One row per document and feature; `text` is null if the feature isn't named.
WITH members AS MATERIALIZED $json_members,
texts AS (
    SELECT grid.*, text, grid.id IN (SELECT id FROM members) AS is_object
    FROM (FROM (SELECT id FROM documents), $features) AS grid
    LEFT JOIN members ON members.id = grid.id AND name = feature
)
FROM $feed_values
