-- Each address's consent at the end of every day on which it made a decision.
SELECT email_key, day, max(state) AS state
FROM (
    SELECT email_key, day, 'in' AS state FROM ({{optin_records}})
    UNION ALL
    SELECT email_key, day, 'out' FROM ({{optout_records}})
)
WHERE email_key IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
