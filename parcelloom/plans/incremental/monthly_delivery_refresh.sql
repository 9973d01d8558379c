SELECT
    date_trunc('month', event_date)::DATE AS month,
    recipient_country,
    delivery_mode,
    count(DISTINCT numero_colis) AS parcel_count,
    count(DISTINCT numero_colis) FILTER (loaded_at < '2024-11-01') AS previous_count,
    max(max(loaded_at)) OVER (PARTITION BY month) >= '2024-11-01' AS refreshed
FROM ({{delivery_rows}})
WHERE numero_colis IS NOT NULL AND event_date IS NOT NULL
GROUP BY month, recipient_country, delivery_mode
