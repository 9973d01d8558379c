SELECT id_utilisateur, first_label AS date_creation
FROM (
    SELECT id_utilisateur, min(date_creation) AS first_label
    FROM shipments
    WHERE id_utilisateur IS NOT NULL AND numero_colis IS NOT NULL
    GROUP BY id_utilisateur
)
WHERE first_label > '2023-10-31' AND first_label <= '2024-10-31'
