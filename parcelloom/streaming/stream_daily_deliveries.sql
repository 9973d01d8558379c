SELECT event_date::DATE AS delivery_day, event_country, delivery_mode,
       count(DISTINCT numero_colis) AS parcel_count
FROM ({{delivery_rows}})
WHERE numero_colis IS NOT NULL AND loaded_at <= event_date + INTERVAL 7 DAY
GROUP BY ALL
