WITH orders AS (
    SELECT *
    FROM ({{delivery_rows}})
    WHERE event_country = 'FR' AND shipping_id IS NOT NULL AND email_key IS NOT NULL
)
SELECT
    start::DATE AS month,
    count(DISTINCT shipping_id) AS total_orders,
    count(DISTINCT email_key) AS unique_customers,
    total_orders / nullif(unique_customers, 0) AS average_order_frequency
FROM generate_series(DATE '2020-11-01', DATE '2024-10-01', INTERVAL 1 MONTH) AS months (start)
LEFT JOIN orders
    ON first_event_date >= start - INTERVAL 11 MONTH AND first_event_date < start + INTERVAL 1 MONTH
GROUP BY start
