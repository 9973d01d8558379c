-- The opt-in records with an address that never opted out.
SELECT *
FROM ({{optin_records}})
ANTI JOIN ({{optout_records}}) USING (email_key)
WHERE email_key IS NOT NULL
