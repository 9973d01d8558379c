-- The rows of `department_volume_forecast` without the forecast.
SELECT
    department,
    start::DATE AS month,
    count(DISTINCT numero_colis) FILTER (date_diff('month', event_date, start) = 0) AS actual,
    count(DISTINCT numero_colis) FILTER (date_diff('month', event_date, start) = 12) AS last_year
FROM ({{delivery_rows}}),
     generate_series(DATE '2024-05-01', DATE '2024-10-01', INTERVAL 1 MONTH) AS months (start)
WHERE recipient_country = 'FR' AND department IS NOT NULL AND numero_colis IS NOT NULL
GROUP BY ALL
HAVING min(event_date) < '2024-05-01'
