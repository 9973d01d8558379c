WITH messages AS (
    SELECT
        *,
        (dateannonce, message_id) AS version,
        translate(body ->> '$.destinataire.telephone1', ' .', '') AS digits,
        body ->> '$.destinataire.adresse.codePostal' AS code,
        body ->> '$.livraison.pays' AS pays
    FROM ({{announcement_messages}})
    WHERE dateannonce IS NOT NULL AND email_key IS NOT NULL
)
SELECT
    email_key,
    last(digits ORDER BY version)
        FILTER (regexp_full_match(digits, '\d{10}') AND digits[5:] <> '000000') AS phone,
    last(code ORDER BY version) FILTER (code[1] NOT IN ('', '@')) AS postal_code,
    last(pays ORDER BY version) FILTER (pays <> '') AS country,
    max(dateannonce) AS last_announced,
    count(DISTINCT idfast) AS shipment_count
FROM messages
GROUP BY email_key
