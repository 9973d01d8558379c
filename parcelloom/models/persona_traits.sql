-- The rows of `customer_personas` without the persona.
WITH orders AS (
    SELECT email_key, min(first_event_date)::DATE AS day,
           max(if(delivery_mode = 'APM', 1, 0)) AS locker,
           max(if(delivery_mode = 'HOME', 1, 0)) AS home
    FROM ({{delivery_rows}})
    WHERE shipping_id IS NOT NULL AND email_key IS NOT NULL AND first_event_date IS NOT NULL
    GROUP BY shipping_id, email_key
)
SELECT email_key, count(*) AS order_count, DATE '2024-10-31' - max(day) AS recency_days,
       avg(locker) AS locker_share, avg(home) AS home_share
FROM orders
WHERE day BETWEEN '2022-10-31' AND '2024-10-31'
GROUP BY email_key
