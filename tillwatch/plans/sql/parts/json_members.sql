-- The last text under each name in the `document` of `documents`; objects also name themselves.
-- DuckDB also accepts trailing commas and other spellings of NaN, so those are ruled out first.
WITH objects AS MATERIALIZED (
    SELECT id, document, regexp_replace(document, '"([^"\\]|\\.)*"', '""', 'g') AS outline
    FROM documents
    WHERE json_valid(document) AND regexp_matches(outline, '^\s*\{')
      AND NOT regexp_matches(outline, ',\s*[\]}]')
      AND NOT regexp_matches(
          regexp_replace(outline, 'true|false|null|[^-]NaN|Infinity', '', 'g'), '[a-df-zA-DF-Z]'
      )
),
members AS (
    SELECT id, unnest(json_keys(document)) AS name,
           generate_subscripts(json_keys(document), 1) AS place,
           unnest(json_extract_string(document, '$.*')) AS text
    FROM objects
)
SELECT id, name, arg_max(coalesce(text, ''), place) AS text FROM members GROUP BY ALL
UNION ALL
SELECT id, NULL, NULL FROM objects
