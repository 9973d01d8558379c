-- The announcements that are JSON objects, with their fields as columns.
WITH documents AS (
    SELECT message_id, loaded_at, CASE WHEN json_valid(doc) THEN doc END AS body
    FROM announcements
)
SELECT
    *,
    body ->> '$.idExpedition' AS idfast,
    body ->> '$.numeroExpedition' AS numeroexpedition,
    body ->> '$.codeMarque' AS marquetech,
    body ->> '$.codeEnseigne' AS codeenseigne,
    upper(trim(body ->> '$.destinataire.email', ' ')) AS email_destinataire,
    nullif(email_destinataire, '') AS email_key,
    body ->> '$.livraison.mode' AS modelivraisoncode,
    coalesce(body ->> '$.lirem', 'N/A') AS point_remise,
    try_cast(left(regexp_extract(
        body ->> '$.dateAnnonce',
        '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?)Z?$', 1
    ), 26) AS TIMESTAMP) AS dateannonce,
    (idfast || numeroexpedition || marquetech) IS NOT NULL AND dateannonce IS NOT NULL AS complete
FROM documents
WHERE json_type(body) = 'OBJECT'
