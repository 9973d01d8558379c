WITH waits AS (
    SELECT
        delivery_mode,
        min(event_date) FILTER (event_type = 'ParcelAvailable') AS since,
        min(event_date) FILTER (event_type = 'ParcelDelivered') AS until,
        if(until >= since, (epoch_us(until) - epoch_us(since)) // 60000000, NULL) AS wait
    FROM parcel_events
    WHERE numero_colis IS NOT NULL
    GROUP BY numero_colis, delivery_mode
    HAVING since IS NOT NULL
)
SELECT
    date_trunc('month', since)::DATE AS month,
    delivery_mode,
    count(*) AS arrived,
    count(wait) AS collected,
    list(wait ORDER BY wait NULLS LAST)[(collected + 1) // 2] AS median_minutes,
    list(wait ORDER BY wait NULLS LAST)[(9 * collected + 9) // 10] AS p90_minutes
FROM waits
GROUP BY month, delivery_mode
