WITH RECURSIVE messages AS (
    SELECT 'announcements' AS feed, * FROM announcements
    UNION ALL
    SELECT 'tracking_events', * FROM tracking_events
),
members AS (
    SELECT feed, message_id, loaded_at, NULL::VARCHAR AS path, try_cast(doc AS JSON) AS member
    FROM messages
    UNION ALL
    SELECT feed, message_id, loaded_at, concat_ws('.', path, unnest(json_keys(member))),
           unnest(json_extract(member, '$.*'))
    FROM members
    WHERE json_type(member) = 'OBJECT'
)
SELECT
    feed,
    path,
    CASE
        WHEN json_type(member) = 'VARCHAR' THEN 'string'
        WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(member))
    END AS json_type,
    count(DISTINCT message_id) AS messages,
    min(loaded_at) AS first_loaded,
    max(loaded_at) AS last_loaded
FROM members
WHERE path IS NOT NULL
GROUP BY ALL
