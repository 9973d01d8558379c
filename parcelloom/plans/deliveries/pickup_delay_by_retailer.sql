WITH announced AS (
    SELECT DISTINCT ON (idfast) idfast, codeenseigne, dateannonce
    FROM ({{announcement_messages}})
    WHERE idfast IS NOT NULL AND dateannonce IS NOT NULL
    ORDER BY dateannonce, message_id
),
delays AS (
    SELECT codeenseigne, (epoch_us(first_pickup) - epoch_us(dateannonce)) // 1000000 AS delay
    FROM announced
    LEFT JOIN ({{first_pickup_times}}) ON id_expedition = idfast AND first_pickup >= dateannonce
)
SELECT
    codeenseigne,
    count(*) AS announced,
    count(delay) AS measured,
    list(delay ORDER BY delay NULLS LAST)[(measured + 1) // 2] AS median_seconds,
    list(delay ORDER BY delay NULLS LAST)[(9 * measured + 9) // 10] AS p90_seconds
FROM delays
GROUP BY codeenseigne
