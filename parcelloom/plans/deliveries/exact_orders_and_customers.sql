-- The counts that `approx_purchase_frequency` estimates.
SELECT event_country, count(DISTINCT shipping_id) AS total_orders,
       count(DISTINCT recipient_email) AS unique_customers
FROM ({{delivery_rows}})
WHERE event_country IS NOT NULL AND first_event_date >= '2023-10-31'
GROUP BY ROLLUP (event_country)
