SELECT email_key, count(DISTINCT recipient_email) AS spellings
FROM ({{delivery_rows}})
WHERE email_key IS NOT NULL
GROUP BY email_key
HAVING spellings > 1
