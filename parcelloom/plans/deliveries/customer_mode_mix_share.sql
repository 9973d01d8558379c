WITH counts AS (
    SELECT mode_usage, count(*) AS n, sum(n) OVER () AS total
    FROM (
        SELECT if(count(DISTINCT delivery_mode) = 1, min(delivery_mode), 'Mixed') AS mode_usage
        FROM ({{point_delivery_rows}})
        WHERE email_key IS NOT NULL
        GROUP BY email_key
    )
    GROUP BY mode_usage
)
SELECT mode_usage, n AS customers, (20000 * n + total) // (2 * total) / 100 AS percentage
FROM counts
