-- The graph that `point_catchment_areas` splits, with every link in both directions.
WITH uses AS (
    SELECT email_key, delivery_point_code AS point
    FROM ({{delivery_rows}})
    WHERE point IS NOT NULL
    GROUP BY email_key, point
    QUALIFY count(*) OVER (PARTITION BY email_key) <= 20
)
SELECT one.point AS a, other.point AS b, count(*) AS weight
FROM uses one
JOIN uses other USING (email_key)
WHERE one.point <> other.point
GROUP BY ALL
