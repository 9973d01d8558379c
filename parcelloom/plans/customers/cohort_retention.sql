WITH orders AS (
    SELECT *,
           date_trunc('month', min(order_time) OVER (PARTITION BY email_key))::DATE AS cohort_month
    FROM ({{delivered_orders}})
),
activity AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_time)::INT AS months_since,
           count(DISTINCT email_key) AS active_customers
    FROM orders
    GROUP BY ALL
),
cohorts AS (SELECT cohort_month, count(DISTINCT email_key) AS cohort_size FROM orders GROUP BY ALL)
SELECT *, active_customers / cohort_size AS retention
FROM activity
JOIN cohorts USING (cohort_month)
