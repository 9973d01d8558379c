SELECT id, is_email_optin, bool_or(on_web) IS TRUE AS compte_cree_sur_site,
       bool_or(a.estabonneoptinmr) IS TRUE AS estabonneoptinmr
FROM web_users
LEFT JOIN ({{qualifying_accounts}}) a ON email_key = upper(trim(web_users.email, ' '))
GROUP BY id, is_email_optin
