WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY idfast ORDER BY dateannonce, message_id) AS number,
           count(*) OVER (PARTITION BY idfast) AS last_number
    FROM ({{announcement_messages}})
    WHERE dateannonce IS NOT NULL
)
SELECT
    b.codeenseigne,
    count(*) AS shipment_count,
    count(*) FILTER (a.email_key IS DISTINCT FROM b.email_key) AS new_recipient,
    count(*) FILTER (a.modelivraisoncode IS DISTINCT FROM b.modelivraisoncode) AS new_mode,
    count(*) FILTER ((a.body ->> '$.lirem') IS DISTINCT FROM (b.body ->> '$.lirem')) AS new_point
FROM versions a
JOIN versions b USING (idfast)
WHERE a.number = 1 AND b.number = b.last_number
GROUP BY ALL
