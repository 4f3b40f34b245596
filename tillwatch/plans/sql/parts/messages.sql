-- Each distinct message with its features `f`, or the reason why it is unusable.
WITH documents AS MATERIALIZED (
    SELECT DISTINCT *, topic_partition || ':' || topic_offset AS id, payload AS document
    FROM topic_messages
),
ids AS (
    SELECT id, TRY_CAST(trim(text, ' ') AS BIGINT) AS transaction_id
    FROM $json_members WHERE name = 'id' AND regexp_full_match(text, ' *[+-]?[0-9]+ *')
),
checked AS (
    SELECT id, list(x ORDER BY place) AS f, bool_and(is_object) AS is_object,
           bool_or(text ISNULL) AS lacks_feature, bool_or(junk) AS has_junk
    FROM $json_features GROUP BY id
)
SELECT id, topic_partition, topic_offset, sent_at, payload, transaction_id, f, CASE
    WHEN NOT is_object THEN 'not_an_object'
    WHEN transaction_id ISNULL THEN 'bad_id'
    WHEN lacks_feature THEN 'absent_feature'
    WHEN has_junk THEN 'junk_value'
END AS reason
FROM documents JOIN checked USING (id) LEFT JOIN ids USING (id)
