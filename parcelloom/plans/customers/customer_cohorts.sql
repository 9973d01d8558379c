SELECT
    customers.*,
    on_web IS TRUE AS compte_cree_sur_site,
    opted_in IS TRUE AS estabonneoptinmr,
    year(premiere_activite) = 2023 AS activ_an_1,
    premiere_activite > '2023-10-31' AS activ_12,
    premiere_activite > '2022-10-31' AND NOT activ_12 AS activ_24,
    premiere_activite > '2021-10-31' AND NOT activ_12 AND NOT activ_24 AS activ_36
FROM ({{customer_first_activity}}) customers
LEFT JOIN (
    SELECT DISTINCT email_key, on_web, estabonneoptinmr AS opted_in FROM ({{qualifying_accounts}})
) ON email_key = email
WHERE premiere_activite <= '2024-10-31'
