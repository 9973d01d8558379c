-- The rows of `campaign_control_group` before the draw.
SELECT email_key, min(postal_code) FILTER (postal_code[1] <> '@')[:2] AS department,
       count(*) OVER (PARTITION BY department) AS stratum_size
FROM ({{reachable_records}})
GROUP BY email_key
