SELECT
    email_key,
    count(*) AS account_count,
    bool_or(on_web) AS compte_cree_sur_site,
    bool_or(a.estabonneoptinmr) IS TRUE AS estabonneoptinmr,
    count(DISTINCT a.estabonneoptinmr) = 2 AS optin_conflict,
    min(a.datepremiercolis) AS datepremiercolis
FROM ({{qualifying_accounts}}) a
GROUP BY email_key
