-- Deliveries to staffed points and lockers in the two years before the run date.
SELECT *
FROM ({{delivery_rows}})
WHERE delivery_mode IN ('PUDO', 'APM') AND first_event_date >= '2022-10-31'
