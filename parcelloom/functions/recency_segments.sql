-- The recency segments, each from its `least` to its `most` whole months.
SELECT *
FROM (
    VALUES ('less than 3 months', -999999, 2), ('3-6 months', 3, 5), ('6+ months', 6, 999999)
) AS segments (segment, least, most)
