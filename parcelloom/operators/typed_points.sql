-- The types under which each point of the network is listed.
SELECT country || '-' || code AS point_code, type AS point_type
FROM pickup_locations
WHERE point_code IS NOT NULL
GROUP BY ALL
