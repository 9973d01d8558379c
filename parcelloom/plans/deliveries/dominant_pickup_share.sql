WITH counts AS (
    SELECT kind, count(*) AS n, sum(n) OVER () AS total
    FROM (
        SELECT if(bool_or(type_point_retrait = 'APM'), 'APM', 'REL') AS kind
        FROM parcel_events
        WHERE evenement = 'ColisLivre' AND type_point_retrait IN ('REL', 'APM')
          AND first_event_date >= '2022-10-31'
        GROUP BY numero_colis
    )
    GROUP BY kind
)
SELECT kind AS type_point_retrait, (20000 * n + total) // (2 * total) / 100 AS pourcentage
FROM counts
