-- The counts that `approx_rolling_reach` estimates.
WITH active AS (
    SELECT DISTINCT date_trunc('month', first_event_date)::DATE AS month, delivery_mode, email_key
    FROM ({{delivery_rows}})
    WHERE delivery_mode IN ('PUDO', 'APM', 'HOME') AND month IS NOT NULL AND email_key IS NOT NULL
),
ages AS (
    SELECT reported.month, delivery_mode,
           min(date_diff('month', active.month, reported.month)) AS age
    FROM (SELECT DISTINCT month, delivery_mode FROM active) reported
    JOIN active USING (delivery_mode)
    WHERE active.month <= reported.month
    GROUP BY reported.month, delivery_mode, email_key
)
SELECT month, delivery_mode, count_if(age < 1) AS reach_1, count_if(age < 12) AS reach_12,
       count_if(age < 24) AS reach_24, count_if(age < 36) AS reach_36
FROM ages
GROUP BY ALL
ORDER BY ALL
