WITH erased AS (SELECT email_key FROM ({{optout_records}}) WHERE motif = 'effacement'),
users AS (
    SELECT billing_address_id, (upper(trim(email, ' ')) IN (FROM erased)) IS TRUE AS touched
    FROM web_users
),
counts (table_name, rows_before, rows_deleted, rows_blanked) AS (
    SELECT 'web_users', count(*), count(*) FILTER (touched), 0 FROM users
    UNION ALL
    SELECT 'addresses', count(*), count(*) FILTER (
        EXISTS (FROM users WHERE billing_address_id = id AND touched)
        AND NOT EXISTS (FROM users WHERE billing_address_id = id AND NOT touched)
    ), 0
    FROM addresses
    UNION ALL
    SELECT 'accounts', count(*), count(*) FILTER (upper(trim(email, ' ')) IN (FROM erased)), 0
    FROM accounts
    UNION ALL
    SELECT 'parcels', count(*), 0,
           count(*) FILTER (upper(trim(email_expediteur, ' ')) IN (FROM erased))
    FROM parcels
    UNION ALL
    SELECT 'parcel_events', count(*), 0,
           count(*) FILTER (upper(trim(recipient_email, ' ')) IN (FROM erased))
    FROM parcel_events
)
SELECT *, rows_before - rows_deleted AS rows_after FROM counts
