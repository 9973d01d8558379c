WITH counts (orders, people) AS (
    SELECT count(DISTINCT shipping_id), count(DISTINCT recipient_email)
    FROM ({{delivery_rows}})
    WHERE event_country = 'FR' AND first_event_date >= '2023-10-31'
)
SELECT orders AS total_orders, people AS unique_customers,
       (20 * orders + people) // nullif(2 * people, 0) / 10 AS average_order_frequency
FROM counts
