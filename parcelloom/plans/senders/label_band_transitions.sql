WITH volumes AS (
    SELECT id, date_trunc('month', date_creation)::DATE AS month, count(DISTINCT numero_colis) AS n
    FROM shipments
    JOIN web_users ON id = id_utilisateur AND NOT est_pro
    GROUP BY ALL
),
banded AS (
    SELECT id, month, band
    FROM volumes
    JOIN ({{volume_bands}}) bands ON n BETWEEN bands.least AND bands.most
),
earlier AS (SELECT id, (month + INTERVAL 1 MONTH)::DATE AS month, band FROM banded)
SELECT month, coalesce(earlier.band, 'none') AS band_before,
       coalesce(banded.band, 'none') AS band_after, count(*) AS user_count
FROM earlier
FULL JOIN banded USING (id, month)
WHERE month BETWEEN '2023-01-01' AND '2024-10-01'
GROUP BY ALL
