WITH paths AS (
    SELECT unnest([
        'idExpedition', 'numeroExpedition', 'codeMarque', 'codeEnseigne', 'dateAnnonce', 'lirem',
        'livraison.mode', 'livraison.pays',
        'expediteur.email', 'expediteur.telephone1', 'expediteur.telephone2',
        'expediteur.adresse.codePostal', 'expediteur.adresse.pays',
        'destinataire.email', 'destinataire.telephone1', 'destinataire.telephone2',
        'destinataire.adresse.codePostal'
    ]) AS path
),
found AS (
    SELECT path, message_id, json_type(body, '$.' || path) AS kind, body ->> ('$.' || path) AS text
    FROM paths
    LEFT JOIN ({{announcement_messages}}) ON true
)
SELECT
    path,
    count(*) FILTER (text <> '') AS filled,
    count(*) FILTER (text = '') AS empty,
    count(*) FILTER (kind = 'NULL') AS json_null,
    count(message_id) FILTER (kind IS NULL) AS missing
FROM found
GROUP BY path
