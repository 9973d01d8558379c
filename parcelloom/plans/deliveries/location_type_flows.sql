WITH kinds AS (
    SELECT point_code, CASE
        WHEN list_has_all(list(point_type), ['PUDO', 'LOCKER']) THEN 'BOTH'
        ELSE coalesce(min(point_type) FILTER (point_type IN ('PUDO', 'LOCKER')), 'OTHER')
    END AS kind
    FROM ({{typed_points}})
    GROUP BY point_code
)
SELECT
    date_trunc('month', event_date)::DATE AS month,
    if(pickup_point_code IS NULL, 'NONE', coalesce(origin.kind, 'UNKNOWN')) AS from_kind,
    if(delivery_point_code IS NULL, 'NONE', coalesce(target.kind, 'UNKNOWN')) AS to_kind,
    count(DISTINCT numero_colis) AS parcel_count
FROM ({{delivery_rows}})
LEFT JOIN kinds origin ON origin.point_code = pickup_point_code
LEFT JOIN kinds target ON target.point_code = delivery_point_code
WHERE numero_colis IS NOT NULL AND event_date IS NOT NULL
GROUP BY ALL
