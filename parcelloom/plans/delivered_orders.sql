-- Each delivered shipment and recipient, with the time of the order.
SELECT shipping_id, email_key, min(first_event_date) AS order_time
FROM ({{delivery_rows}})
WHERE shipping_id IS NOT NULL AND email_key IS NOT NULL AND first_event_date IS NOT NULL
GROUP BY ALL
