WITH counts AS (
    SELECT dominant_mode, count(*) AS n, sum(n) OVER () AS total
    FROM (
        SELECT if(bool_or(delivery_mode = 'APM'), 'APM', 'PUDO') AS dominant_mode
        FROM ({{point_delivery_rows}})
        GROUP BY shipping_id
    )
    GROUP BY dominant_mode
)
SELECT dominant_mode, (20000 * n + total) // (2 * total) / 100 AS percentage FROM counts
