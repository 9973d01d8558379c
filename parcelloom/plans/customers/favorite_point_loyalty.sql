WITH collections AS (
    SELECT id, favorite_pickup_code, numero_colis, delivery_point_code AS code
    FROM web_users
    JOIN ({{delivery_rows}}) ON email_key = upper(trim(email, ' '))
    WHERE event_date >= '2021-10-31' AND numero_colis IS NOT NULL AND code IS NOT NULL
),
most_used AS (
    SELECT DISTINCT ON (id) id, code AS most_used_code,
           count(DISTINCT numero_colis) AS most_used_parcels
    FROM collections
    GROUP BY id, code
    ORDER BY most_used_parcels DESC, code
)
SELECT
    id,
    count(DISTINCT numero_colis) AS parcel_count,
    most_used_code,
    most_used_parcels,
    favorite_pickup_code,
    count(DISTINCT numero_colis) FILTER (code = favorite_pickup_code) AS favorite_parcels,
    favorite_parcels = most_used_parcels AS favorite_is_top
FROM collections
JOIN most_used USING (id)
GROUP BY id, most_used_code, most_used_parcels, favorite_pickup_code
