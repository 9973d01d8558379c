-- The recently active rows, with the kinds of site at both ends of the route.
WITH points AS ({{typed_points}}),
lockers AS (SELECT point_code FROM points WHERE point_type = 'LOCKER'),
shops AS (SELECT point_code FROM points WHERE point_type = 'PUDO')
SELECT
    *,
    (pickup_point_code IN (FROM lockers)) IS TRUE AS has_dropped_in_locker,
    (pickup_point_code IN (FROM shops)) IS TRUE AS has_dropped_in_pudo,
    (delivery_point_code IN (FROM lockers)) IS TRUE AS has_sent_to_locker,
    (delivery_point_code IN (FROM shops)) IS TRUE AS has_sent_to_pudo
FROM ({{active_rows}})
