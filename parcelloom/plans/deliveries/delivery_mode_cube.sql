SELECT
    grouping(order_year, department, delivery_mode)::INT AS totalled,
    order_year,
    department,
    delivery_mode,
    count(DISTINCT shipping_id) AS shipment_count,
    count(DISTINCT email_key) AS customers
FROM (SELECT *, year(first_event_date)::INT AS order_year FROM ({{delivery_rows}}))
WHERE recipient_country = 'FR' AND shipping_id IS NOT NULL
GROUP BY CUBE (order_year, department, delivery_mode)
