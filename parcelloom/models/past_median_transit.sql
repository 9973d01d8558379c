-- The constant prediction that `transit_time_model` has to beat.
SELECT median(actual_hours) AS hours FROM ({{journey_times}}) WHERE arrived_at < '2024-01-01'
