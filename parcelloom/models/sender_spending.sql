WITH owned AS (
    SELECT DISTINCT ON (numero_colis) numero_colis, id_utilisateur, date_creation
    FROM shipments
    WHERE numero_colis IS NOT NULL AND id_utilisateur IS NOT NULL AND date_creation IS NOT NULL
    ORDER BY date_creation, id_envoi
)
SELECT
    id_utilisateur,
    coalesce(sum(montant_centimes) FILTER (date_facture BETWEEN '2022-11-01' AND '2023-10-31'), 0),
    coalesce(sum(montant_centimes) FILTER (date_facture BETWEEN '2023-11-01' AND '2024-10-31'), 0)
FROM owned
LEFT JOIN (SELECT DISTINCT * FROM billing) USING (numero_colis)
WHERE id_utilisateur IN (SELECT id FROM web_users WHERE NOT est_pro)
GROUP BY id_utilisateur
HAVING min(date_creation) < '2023-11-01'
