SELECT email_key, max(day) AS last_optout
FROM ({{optout_records}})
WHERE email_key IS NOT NULL
GROUP BY email_key
