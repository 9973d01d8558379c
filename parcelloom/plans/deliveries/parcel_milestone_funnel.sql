SELECT
    month,
    count(DISTINCT numero_colis) AS parcel_count,
    count(DISTINCT numero_colis) FILTER (event_type = 'ParcelPickedUp') AS picked_up,
    count(DISTINCT numero_colis) FILTER (event_type = 'ParcelAvailable') AS available,
    count(DISTINCT numero_colis) FILTER (event_type = 'ParcelDelivered') AS delivered,
    count(DISTINCT numero_colis) FILTER (event_type = 'ParcelReturned') AS returned,
    (20000 * delivered + parcel_count) // (2 * parcel_count) / 100 AS delivered_percentage
FROM (
    SELECT *, date_trunc('month', min(event_date) OVER (PARTITION BY numero_colis))::DATE AS month
    FROM parcel_events
    WHERE numero_colis IS NOT NULL AND event_date IS NOT NULL
)
GROUP BY month
