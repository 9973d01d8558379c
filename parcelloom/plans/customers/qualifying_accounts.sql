-- The active accounts that had a parcel by the run date.
SELECT *, upper(trim(email, ' ')) AS email_key, (origine = 'WEB') IS TRUE AS on_web
FROM accounts
WHERE membreactif AND datepremiercolis <= '2024-10-31' AND email_key <> ''
