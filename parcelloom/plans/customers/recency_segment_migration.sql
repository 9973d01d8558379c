-- Both dates are the last of a long month, so every month begun by then is also complete.
WITH segments AS ({{recency_segments}}),
ages AS (
    SELECT
        date_diff('month', max(order_time) FILTER (order_time < '2023-11-01'), DATE '2023-10-31')
            AS earlier,
        date_diff('month', max(order_time) FILTER (order_time < '2024-11-01'), DATE '2024-10-31')
            AS later
    FROM web_users
    LEFT JOIN ({{delivered_orders}}) ON email_key = upper(trim(email, ' '))
    GROUP BY id
),
moves AS (
    SELECT coalesce(a.segment, 'Prospect') AS segment_before,
           coalesce(b.segment, 'Prospect') AS segment_after,
           count(*) AS user_count
    FROM ages
    LEFT JOIN segments a ON earlier BETWEEN a.least AND a.most
    LEFT JOIN segments b ON later BETWEEN b.least AND b.most
    GROUP BY ALL
)
SELECT * EXCLUDE (total), (20000 * user_count + total) // (2 * total) / 100 AS percentage
FROM (SELECT *, sum(user_count) OVER (PARTITION BY segment_before) AS total FROM moves)
