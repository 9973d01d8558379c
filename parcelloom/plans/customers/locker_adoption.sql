WITH orders AS (
    SELECT email_key, min(first_event_date) AS placed, bool_or(delivery_mode = 'APM') AS locker,
           min(if(locker, placed, NULL)) OVER (PARTITION BY email_key) AS adopted
    FROM ({{delivery_rows}})
    WHERE delivery_mode IN ('PUDO', 'APM')
      AND shipping_id IS NOT NULL AND email_key IS NOT NULL AND first_event_date IS NOT NULL
    GROUP BY shipping_id, email_key
)
SELECT
    date_trunc('month', adopted)::DATE AS adoption_month,
    count(DISTINCT email_key) AS adopters,
    count(DISTINCT email_key) FILTER (placed < adopted AND NOT locker) AS from_pudo,
    count(*) FILTER (placed > adopted) AS later_orders,
    count(*) FILTER (placed > adopted AND locker) AS later_apm_orders
FROM orders
WHERE adopted IS NOT NULL
GROUP BY ALL
