WITH labels AS (
    SELECT *, date_creation - lag(date_creation) OVER in_order > INTERVAL 30 MINUTE AS after_pause
    FROM shipments
    WHERE id_utilisateur IS NOT NULL AND date_creation IS NOT NULL
    WINDOW in_order AS (PARTITION BY id_utilisateur ORDER BY date_creation)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER in_order AS sitting
    FROM labels
    WINDOW in_order AS (PARTITION BY id_utilisateur ORDER BY date_creation)
)
SELECT id_utilisateur, min(date_creation) AS first_label_at, max(date_creation) AS last_label_at,
       count(*) AS labels, count(DISTINCT numero_colis) AS parcel_count
FROM numbered
GROUP BY id_utilisateur, sitting
