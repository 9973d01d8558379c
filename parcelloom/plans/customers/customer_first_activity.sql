WITH appearances AS (
    SELECT
        *,
        upper(trim(unnest([email_expediteur, email_destinataire]), ' ')) AS email,
        unnest([true, false]) AS sends
    FROM ({{picked_up_shipments}})
)
SELECT
    email,
    first(clientoriginetech ORDER BY date_premier_pec, idfast) AS client,
    bool_or(sends) AS expediteur,
    bool_or(NOT sends) AS destinataire,
    min(date_premier_pec) AS premiere_activite,
    bool_or(sends AND modelivraisoncode = 'RET') IS TRUE AS retour
FROM appearances
WHERE email <> ''
GROUP BY email
