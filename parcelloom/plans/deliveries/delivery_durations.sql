-- The sorted durations whose quantiles `approx_delivery_time_quantiles` estimates.
WITH durations AS (
    SELECT recipient_country, delivery_mode, numero_colis,
           min(epoch_us(event_date) - epoch_us(first_event_date)) / 3600e6 AS hours
    FROM ({{delivery_rows}})
    WHERE numero_colis IS NOT NULL AND event_date >= first_event_date
    GROUP BY ALL
)
SELECT (recipient_country, delivery_mode) AS country_and_mode, list(hours ORDER BY hours) AS hours
FROM durations
GROUP BY country_and_mode
