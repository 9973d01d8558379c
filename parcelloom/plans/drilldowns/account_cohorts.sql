SELECT
    id_compte,
    origine,
    datepremiercolis,
    year(datepremiercolis) = 2023 AS activ_an_1,
    datepremiercolis > '2023-10-31' AS activ_12,
    datepremiercolis > '2022-10-31' AND NOT activ_12 AS activ_24,
    datepremiercolis > '2021-10-31' AND NOT activ_12 AND NOT activ_24 AS activ_36
FROM ({{qualifying_accounts}})
