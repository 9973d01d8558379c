WITH senders AS (
    SELECT upper(trim(email_expediteur, ' ')) AS email_key, count(*) AS n
    FROM parcels
    WHERE email_key <> ''
    GROUP BY email_key
)
SELECT band AS segment_etiquettes, count(*) AS senders, sum(n)::BIGINT AS parcel_count
FROM senders
JOIN ({{volume_bands}}) bands ON n BETWEEN bands.least AND bands.most
GROUP BY band
