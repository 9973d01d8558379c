SELECT
    numero_colis,
    last(event_type ORDER BY event_date, event_type) AS last_event_type,
    max(event_date) AS last_event_date,
    min(event_date) FILTER (event_type = 'ParcelPickedUp') AS picked_up_at,
    min(event_date) FILTER (event_type = 'ParcelAvailable') AS available_at,
    min(event_date) FILTER (event_type = 'ParcelDelivered') AS delivered_at
FROM parcel_events
WHERE numero_colis IS NOT NULL AND event_type IS NOT NULL AND event_date IS NOT NULL
GROUP BY numero_colis
