SELECT
    numero_colis,
    first(delivery_point_code ORDER BY event_date, delivery_point_code NULLS LAST)
        FILTER (event_type = 'ParcelAvailable') AS point_code,
    min(event_date) FILTER (event_type = 'ParcelAvailable') AS available_at,
    available_at + INTERVAL 7 DAY AS due_at,
    min(event_date) FILTER (event_type = 'ParcelDelivered') AS delivered_at
FROM parcel_events
WHERE numero_colis IS NOT NULL AND event_date IS NOT NULL
GROUP BY numero_colis
HAVING due_at <= '2024-10-31' AND (delivered_at IS NULL OR delivered_at > due_at)
