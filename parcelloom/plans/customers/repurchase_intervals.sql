WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY email_key ORDER BY day) AS gap
    FROM (SELECT DISTINCT email_key, order_time::DATE AS day FROM ({{delivered_orders}}))
    WHERE day <= '2024-10-31'
)
SELECT
    email_key,
    count(*) AS order_days,
    max(day) AS last_order_date,
    median(gap)::DOUBLE AS median_gap_days,
    max(gap)::INT AS longest_gap_days,
    DATE '2024-10-31' - last_order_date > longest_gap_days AS overdue
FROM gaps
GROUP BY email_key
HAVING order_days >= 2
