-- The points that each customer used before and after the cut-off of `point_recommendations`.
SELECT DISTINCT email_key, delivery_point_code, event_date < '2024-01-01' AS is_before
FROM ({{delivery_rows}})
WHERE email_key IS NOT NULL AND delivery_point_code IS NOT NULL AND event_date IS NOT NULL
