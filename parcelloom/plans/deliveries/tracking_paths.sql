WITH scans AS (
    SELECT *, lag(code) OVER (PARTITION BY id_expedition ORDER BY scanned_at, code) AS previous
    FROM ({{scan_messages}})
),
journeys AS (
    SELECT
        string_agg(code, '>' ORDER BY scanned_at, code)
            FILTER (code IS DISTINCT FROM previous) AS path,
        (epoch_us(max(scanned_at)) - epoch_us(min(scanned_at))) / 3600e6 AS hours
    FROM scans
    GROUP BY id_expedition
),
counts AS (
    SELECT path, count(*) AS n, sum(n) OVER () AS total, avg(hours) AS mean_hours
    FROM journeys
    GROUP BY path
)
SELECT path, n AS shipment_count, (20000 * n + total) // (2 * total) / 100 AS percentage, mean_hours
FROM counts
