-- The usable tracking scans, with their fields as columns.
WITH documents AS (
    SELECT message_id, loaded_at, CASE WHEN json_valid(doc) THEN doc END AS body
    FROM tracking_events
)
SELECT
    message_id,
    loaded_at,
    body ->> '$.expedition.idExpedition' AS id_expedition,
    body ->> '$.code' AS code,
    body ->> '$.site' AS site,
    try_cast(left(regexp_extract(
        body ->> '$.date', '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?)Z?$', 1
    ), 26) AS TIMESTAMP) AS scanned_at
FROM documents
WHERE id_expedition IS NOT NULL AND code IS NOT NULL AND scanned_at IS NOT NULL
