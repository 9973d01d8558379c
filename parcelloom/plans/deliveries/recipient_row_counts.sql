-- The counts of which `approx_heavy_recipients` estimates the largest.
SELECT email_key, count(*) AS row_count
FROM ({{keyed_events}})
WHERE email_key IS NOT NULL
GROUP BY email_key
