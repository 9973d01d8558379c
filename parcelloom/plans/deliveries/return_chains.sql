WITH RECURSIVE links AS (
    SELECT idfast, min(body ->> '$.idExpeditionOrigine') AS parent_id
    FROM ({{announcement_messages}})
    WHERE idfast IS NOT NULL
    GROUP BY idfast
    HAVING parent_id IS NOT NULL
),
chains AS (
    SELECT idfast, parent_id AS root_id, 1 AS depth
    FROM links
    WHERE parent_id NOT IN (SELECT idfast FROM links)
    UNION ALL
    SELECT links.idfast, root_id, depth + 1
    FROM links
    JOIN chains ON chains.idfast = links.parent_id
)
SELECT *, if(root_id IS NULL, NULL, count(*) OVER (PARTITION BY root_id) + 1) AS chain_size
FROM links
LEFT JOIN chains USING (idfast)
