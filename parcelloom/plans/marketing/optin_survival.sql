WITH subscribers AS (
    SELECT DISTINCT ON (email_key) email_key, source, day AS start
    FROM ({{optin_records}})
    WHERE email_key IS NOT NULL AND day <= '2024-10-31'
    ORDER BY day, file_name, line_no
),
spells AS (
    SELECT s.email_key, source, start, min(o.day) AS left_on
    FROM subscribers AS s
    LEFT JOIN ({{optout_records}}) AS o
        ON o.email_key = s.email_key AND o.day BETWEEN start AND '2024-10-31'
    GROUP BY ALL
),
steps AS (
    SELECT
        source,
        (coalesce(left_on, DATE '2024-10-31') - start)::INTEGER AS tenure_days,
        sum(count(*)) OVER (PARTITION BY source ORDER BY tenure_days DESC)::BIGINT AS at_risk,
        count(left_on) AS opted_out,
        count(*) - count(left_on) AS censored
    FROM spells
    GROUP BY source, tenure_days
)
SELECT *, product(1 - opted_out / at_risk) OVER (PARTITION BY source ORDER BY tenure_days) AS survival
FROM steps
