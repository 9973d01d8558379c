-- The rows of `locker_propensity` without the probability.
SELECT * FROM ({{point_order_history}}) WHERE order_time >= '2024-01-01'
