-- The rows of `churn_scores` without the probability.
SELECT
    email_key,
    count(*) FILTER (order_time < '2024-05-01') AS past_orders,
    DATE '2024-05-01' - max(order_time::DATE) FILTER (order_time < '2024-05-01') AS recency_days,
    NOT bool_or(order_time >= '2024-05-01' AND order_time < '2024-11-01') AS churned
FROM ({{delivered_orders}})
GROUP BY email_key
HAVING past_orders > 0
