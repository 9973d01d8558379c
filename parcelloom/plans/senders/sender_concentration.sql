WITH senders AS (
    SELECT upper(trim(email_expediteur, ' ')) AS email_key, count(*) AS parcel_count
    FROM parcels
    WHERE email_key <> ''
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER largest_first AS position,
    parcel_count / sum(parcel_count) OVER () AS share,
    sum(parcel_count) OVER largest_first / sum(parcel_count) OVER () AS cumulative_share
FROM senders
WINDOW largest_first AS (ORDER BY parcel_count DESC, email_key)
