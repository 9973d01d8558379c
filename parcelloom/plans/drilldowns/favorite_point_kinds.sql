SELECT
    favorite_pickup_code,
    count(DISTINCT id) AS user_count,
    bool_or((point_type = 'LOCKER') IS TRUE) FILTER (point_code IS NOT NULL) AS is_locker,
    bool_or((point_type = 'PUDO') IS TRUE) FILTER (point_code IS NOT NULL) AS is_pudo
FROM web_users
LEFT JOIN ({{typed_points}}) ON point_code = favorite_pickup_code
WHERE favorite_pickup_code IS NOT NULL
GROUP BY favorite_pickup_code
