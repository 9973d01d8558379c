-- The constant prediction that `locker_propensity` has to beat.
SELECT avg(to_locker::INT) AS share FROM ({{point_order_history}}) WHERE order_time < '2024-01-01'
