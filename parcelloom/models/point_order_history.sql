-- Every order to a pickup point, with the number of the customer's earlier ones.
SELECT shipping_id, email_key, min(first_event_date) AS order_time,
       rank() OVER (PARTITION BY email_key ORDER BY order_time) - 1 AS earlier_orders,
       bool_or(delivery_mode = 'APM') AS to_locker
FROM ({{delivery_rows}})
WHERE delivery_mode IN ('PUDO', 'APM')
  AND shipping_id IS NOT NULL AND email_key IS NOT NULL AND first_event_date IS NOT NULL
GROUP BY shipping_id, email_key
