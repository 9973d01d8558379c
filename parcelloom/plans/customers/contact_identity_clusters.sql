WITH RECURSIVE contacts AS (
    SELECT DISTINCT email_key, translate(unnest(
        body ->> ['$.destinataire.telephone1', '$.destinataire.telephone2']
    ), ' .', '') AS phone
    FROM ({{announcement_messages}})
    WHERE email_key IS NOT NULL
),
links AS (
    SELECT *
    FROM contacts
    WHERE regexp_full_match(phone, '\d{10}') AND phone[5:] <> '000000'
    QUALIFY count(*) OVER (PARTITION BY email_key) <= 10
        AND count(*) OVER (PARTITION BY phone) <= 10
),
reach AS (
    SELECT DISTINCT email_key, email_key AS other FROM contacts
    UNION
    SELECT reach.email_key, b.email_key
    FROM reach
    JOIN links a ON a.email_key = other
    JOIN links b ON b.phone = a.phone
)
SELECT email_key, min(other) AS cluster_key, count(*) AS cluster_size,
       bool_or(other IN (SELECT email_key FROM ({{optout_records}}))) IS TRUE AS any_optout
FROM reach
GROUP BY email_key
