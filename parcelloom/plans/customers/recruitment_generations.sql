WITH RECURSIVE messages AS (
    SELECT nullif(upper(trim(body ->> '$.expediteur.email', ' ')), '') AS sender,
           email_key AS recipient, dateannonce
    FROM ({{announcement_messages}})
    WHERE dateannonce IS NOT NULL
),
seen AS (
    SELECT email_key, min(dateannonce) AS first_seen
    FROM (SELECT unnest([sender, recipient]) AS email_key, dateannonce FROM messages)
    WHERE email_key IS NOT NULL
    GROUP BY email_key
),
people AS (
    SELECT me.email_key, me.first_seen, min(other.email_key) AS recruiter
    FROM seen me
    LEFT JOIN messages ON recipient = me.email_key AND dateannonce = me.first_seen
    LEFT JOIN seen other ON other.email_key = sender AND other.first_seen < me.first_seen
    GROUP BY ALL
),
lineage AS (
    SELECT email_key, email_key AS ancestor, 0 AS distance FROM people
    UNION ALL
    SELECT lineage.email_key, recruiter, distance + 1
    FROM lineage
    JOIN people ON people.email_key = ancestor AND recruiter IS NOT NULL
),
offspring AS (
    SELECT ancestor AS email_key, count(*) - 1 AS descendants FROM lineage GROUP BY ancestor
)
SELECT email_key, first_seen, recruiter, arg_max(ancestor, distance) AS root_key,
       max(distance) AS generation, descendants
FROM people
JOIN lineage USING (email_key)
JOIN offspring USING (email_key)
GROUP BY ALL
