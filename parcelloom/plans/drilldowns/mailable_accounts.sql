SELECT id_compte, email, origine
FROM accounts
ANTI JOIN ({{optout_records}}) ON email_key = upper(trim(email, ' '))
WHERE membreactif AND estabonneoptinmr AND trim(email, ' ') <> ''
