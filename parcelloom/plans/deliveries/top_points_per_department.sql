SELECT
    department,
    point_type,
    row_number() OVER (
        PARTITION BY department, point_type ORDER BY count(DISTINCT numero_colis) DESC, point_code
    )::INT AS position,
    point_code,
    count(DISTINCT numero_colis) AS parcel_count
FROM ({{delivery_rows}})
JOIN ({{typed_points}}) ON point_code = delivery_point_code AND point_type IN ('PUDO', 'LOCKER')
WHERE recipient_country = 'FR' AND first_event_date >= '2023-10-31'
  AND numero_colis IS NOT NULL AND department IS NOT NULL
GROUP BY department, point_type, point_code
QUALIFY position <= 3
