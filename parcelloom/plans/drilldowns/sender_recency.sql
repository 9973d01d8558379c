SELECT
    id_utilisateur,
    max(date_creation)::DATE AS last_label_date,
    CASE
        WHEN last_label_date >= '2024-08-01' THEN 'less than 3 months'
        WHEN last_label_date >= '2024-05-01' THEN '3-6 months'
        ELSE '6+ months'
    END AS usage_recency_segment
FROM shipments
WHERE id_utilisateur IS NOT NULL AND date_creation < '2024-11-01'
GROUP BY id_utilisateur
