-- Every combination of a private user's recent label with an invoice line of one of their parcels.
SELECT
    year(date_creation)::INT AS annee,
    month(date_creation)::INT AS mois,
    email_expediteur,
    shipments.numero_colis AS labelled,
    parcels.numero_colis AS billed
FROM shipments
JOIN web_users ON id = id_utilisateur AND NOT est_pro
JOIN parcels ON email_expediteur = email AND marque IN ('X1', 'X2')
JOIN billing
    ON billing.numero_colis = parcels.numero_colis AND code_client IN ('CANAL_WEB', 'PARTENAIRE_Y')
WHERE annee >= 2023
