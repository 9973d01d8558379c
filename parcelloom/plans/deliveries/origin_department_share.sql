WITH counts AS (
    SELECT sender_postal_code[:2] AS area, sender_country, count(sender_city) AS n,
           nullif(sum(n) OVER (), 0) AS total
    FROM ({{delivery_rows}})
    WHERE NOT starts_with(sender_postal_code, '@')
    GROUP BY area, sender_country
)
SELECT area AS department, sender_country AS country,
       (20000 * n + total) // (2 * total) / 100 AS percentage
FROM counts
