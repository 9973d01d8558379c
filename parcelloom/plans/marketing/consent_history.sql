WITH changes AS (
    SELECT *
    FROM ({{consent_days}})
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY email_key ORDER BY day)
)
SELECT email_key, day AS valid_from,
       lead(day) OVER (PARTITION BY email_key ORDER BY day) AS valid_to,
       state, valid_to IS NULL AS is_current
FROM changes
