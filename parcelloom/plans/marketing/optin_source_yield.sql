WITH judged AS (
    SELECT
        source,
        email_key,
        length(email_key) <= 254
            AND regexp_full_match(email_key, '[^@ \t]+@([^@. \t]+\.)+[^@. \t]+') AS valid,
        (email_key IN (SELECT email_key FROM ({{optout_records}}))) IS TRUE AS listed
    FROM ({{optin_records}})
)
SELECT
    source,
    count(*) AS records,
    count(*) FILTER (email_key IS NULL) AS no_address,
    count(*) FILTER (NOT valid) AS invalid,
    count(*) FILTER (valid AND listed) AS opted_out,
    count(*) FILTER (valid AND NOT listed)
        - count(DISTINCT email_key) FILTER (valid AND NOT listed) AS repeated,
    count(DISTINCT email_key) FILTER (valid AND NOT listed) AS mailable
FROM judged
GROUP BY source
