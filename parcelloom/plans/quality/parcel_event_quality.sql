WITH copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY numero_colis, shipping_id, event_type, evenement, status, event_date,
            event_country, creation_date, first_event_date, delivery_mode, type_point_retrait,
            pickup_point_code, delivery_point_code, recipient_email, recipient_postal_code,
            recipient_country, sender_postal_code, sender_country, sender_city
        ORDER BY loaded_at
    ) AS arrival
    FROM parcel_events
)
SELECT
    date_trunc('month', loaded_at)::DATE AS load_month,
    count(*) AS row_count,
    count(*) FILTER (arrival > 1) AS repeats,
    count(*) FILTER (loaded_at > event_date + INTERVAL 24 HOUR) AS late_rows,
    count(*) FILTER (event_date IS NULL) AS undated_rows,
    count(*) FILTER (numero_colis IS NULL OR shipping_id IS NULL) AS unidentified_rows,
    count(*) FILTER (starts_with(recipient_postal_code, '@')) AS masked_rows
FROM copies
GROUP BY ALL
