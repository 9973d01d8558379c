WITH counts AS (
    SELECT department, count(*) AS n, sum(n) OVER () AS total
    FROM ({{delivery_rows}})
    WHERE recipient_country = 'FR' AND department IS NOT NULL
    GROUP BY department
)
SELECT department, 'FR' AS country, (20000 * n + total) // (2 * total) / 100 AS percentage
FROM counts
