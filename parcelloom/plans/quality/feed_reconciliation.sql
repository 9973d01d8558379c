WITH announced AS (
    SELECT idfast AS id_expedition, min(dateannonce) AS first_announced
    FROM ({{announcement_messages}})
    WHERE idfast IS NOT NULL AND dateannonce IS NOT NULL
    GROUP BY idfast
)
SELECT
    id_expedition,
    CASE
        WHEN first_pickup IS NULL THEN 'not_picked_up'
        WHEN first_announced IS NULL THEN 'not_announced'
        WHEN first_pickup < first_announced THEN 'pickup_first'
    END AS finding,
    first_announced,
    first_pickup
FROM announced
FULL JOIN ({{first_pickup_times}}) USING (id_expedition)
WHERE finding IS NOT NULL
