WITH delivered AS (
    SELECT recipient_country, min(event_date) AS delivered_at
    FROM ({{delivery_rows}})
    WHERE numero_colis IS NOT NULL AND event_date IS NOT NULL
    GROUP BY recipient_country, numero_colis
)
SELECT
    recipient_country,
    count(*) FILTER (delivered_at BETWEEN '2023-10-31' AND '2024-10-31') AS parcels_12,
    count(*) FILTER (delivered_at BETWEEN '2022-10-31' AND '2024-10-31') AS parcels_24,
    count(*) FILTER (delivered_at BETWEEN '2021-10-31' AND '2024-10-31') AS parcels_36
FROM delivered
GROUP BY recipient_country
