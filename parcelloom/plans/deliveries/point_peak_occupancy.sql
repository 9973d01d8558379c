WITH arrivals AS (
    SELECT numero_colis, delivery_point_code AS point_code, min(event_date) AS since
    FROM parcel_events
    WHERE event_type = 'ParcelAvailable' AND numero_colis IS NOT NULL AND point_code IS NOT NULL
    GROUP BY ALL
),
stays AS (
    SELECT point_code, since, least(since + INTERVAL 14 DAY, min(e.event_date)) AS until
    FROM arrivals a
    LEFT JOIN parcel_events e
        ON e.numero_colis = a.numero_colis AND e.event_date >= since
       AND e.event_type IN ('ParcelDelivered', 'ParcelReturned')
    GROUP BY a.numero_colis, point_code, since
    HAVING until > since
),
levels AS (
    SELECT point_code, since, (
        SELECT count(*)
        FROM stays other
        WHERE other.point_code = s.point_code AND other.since <= s.since AND other.until > s.since
    ) AS waiting
    FROM stays s
)
SELECT point_code, count(*) AS stays, max(waiting) AS peak_parcels,
       first(since ORDER BY waiting DESC, since) AS peak_at
FROM levels
GROUP BY point_code
