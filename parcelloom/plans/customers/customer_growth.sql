WITH states AS (
    SELECT
        start::DATE AS month,
        bool_or(date_diff('month', order_time, start) BETWEEN 0 AND 11) AS is_active,
        bool_or(date_diff('month', order_time, start) BETWEEN 1 AND 12) AS was_active,
        min(order_time) >= start AS is_first
    FROM ({{delivered_orders}}),
         generate_series(date_trunc('month', order_time), DATE '2024-10-01', INTERVAL 1 MONTH)
            AS months (start)
    GROUP BY email_key, start
)
SELECT
    month,
    count(*) FILTER (is_active AND is_first) AS new,
    count(*) FILTER (is_active AND NOT is_first) AS won_back,
    count(*) FILTER (was_active) AS lost,
    new + won_back - lost AS net_change
FROM states
WHERE is_active <> was_active
GROUP BY month
