-- The run date is the last of a long month, so every month begun by then is also complete.
WITH users AS (
    SELECT id, address, count(DISTINCT numero_colis) AS parcel_count,
           max(creation_date)::DATE AS last_parcel_date
    FROM ({{french_subscribers}})
    ANTI JOIN ({{optout_records}}) optouts ON optouts.email_key = address
    LEFT JOIN ({{active_rows}}) events ON events.email_key = address
    WHERE address <> ''
    GROUP BY ALL
)
SELECT id, address AS email_key, parcel_count,
       if(parcel_count = 0, 'Prospect', 'Client') AS user_type,
       last_parcel_date, coalesce(segment, 'Prospect') AS usage_recency_segment
FROM users
LEFT JOIN ({{recency_segments}}) segments
    ON date_diff('month', last_parcel_date, DATE '2024-10-31')
        BETWEEN segments.least AND segments.most
