-- Every parcel that arrived at its point after its pickup.
SELECT
    numero_colis,
    min(event_date) FILTER (event_type = 'ParcelPickedUp') AS picked_up_at,
    min(event_date) FILTER (event_type = 'ParcelAvailable') AS arrived_at,
    (epoch_us(arrived_at) - epoch_us(picked_up_at)) / 3600e6 AS actual_hours
FROM parcel_events
WHERE numero_colis IS NOT NULL
GROUP BY numero_colis
HAVING actual_hours > 0
