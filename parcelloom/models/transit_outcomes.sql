-- The rows of `transit_time_model` without the prediction.
SELECT numero_colis, picked_up_at, actual_hours
FROM ({{journey_times}})
WHERE picked_up_at >= '2024-01-01'
