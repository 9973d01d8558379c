WITH points AS (SELECT * FROM ({{typed_points}}) WHERE point_type IN ('PUDO', 'LOCKER')),
links (number, link) AS (
    VALUES (1, 'parcels.email_expediteur'), (2, 'parcels.numero_colis'),
           (3, 'shipments.id_utilisateur'), (4, 'web_users.billing_address_id'),
           (5, 'web_users.favorite_pickup_code'), (6, 'parcel_events.pickup_point_code'),
           (7, 'parcel_events.delivery_point_code')
),
referring (number, is_null, matches) AS (
    SELECT 1, email_expediteur IS NULL,
           (SELECT count(*) FROM web_users WHERE email = email_expediteur)
    FROM parcels
    UNION ALL
    SELECT 2, numero_colis IS NULL,
           (SELECT count(*) FROM billing WHERE billing.numero_colis = parcels.numero_colis)
    FROM parcels
    UNION ALL
    SELECT 3, id_utilisateur IS NULL, (SELECT count(*) FROM web_users WHERE id = id_utilisateur)
    FROM shipments
    UNION ALL
    SELECT 4, billing_address_id IS NULL,
           (SELECT count(*) FROM addresses WHERE addresses.id = billing_address_id)
    FROM web_users
    UNION ALL
    SELECT 5, favorite_pickup_code IS NULL,
           (SELECT count(*) FROM points WHERE point_code = favorite_pickup_code)
    FROM web_users
    UNION ALL
    SELECT 6, pickup_point_code IS NULL,
           (SELECT count(*) FROM points WHERE point_code = pickup_point_code)
    FROM parcel_events
    UNION ALL
    SELECT 7, delivery_point_code IS NULL,
           (SELECT count(*) FROM points WHERE point_code = delivery_point_code)
    FROM parcel_events
)
SELECT
    link,
    count(*) FILTER (is_null) AS null_rows,
    count(*) FILTER (matches = 0 AND NOT is_null) AS unmatched_rows,
    count(*) FILTER (matches = 1) AS single_rows,
    count(*) FILTER (matches > 1) AS multiplied_rows,
    coalesce(sum(matches), 0)::BIGINT AS joined_rows
FROM links
LEFT JOIN referring USING (number)
GROUP BY link
