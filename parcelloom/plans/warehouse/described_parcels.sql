-- The parcel mart without its ids, which depend on the order of its builds.
WITH known AS (
    SELECT numero_colis FROM parcels
    UNION SELECT numero_colis FROM billing
    UNION SELECT numero_colis FROM parcel_events
),
events AS (
    SELECT *, nullif(upper(trim(recipient_email, ' ')), '') AS recipient_key FROM parcel_events
),
recipients AS (
    SELECT DISTINCT ON (numero_colis) numero_colis, recipient_key
    FROM events
    WHERE recipient_key IS NOT NULL
    ORDER BY event_date DESC NULLS LAST, recipient_key
),
points AS (
    SELECT DISTINCT ON (numero_colis) numero_colis, delivery_point_code AS point_code
    FROM events
    WHERE delivery_point_code IS NOT NULL
    ORDER BY event_date DESC NULLS LAST, delivery_point_code
),
kinds AS (
    SELECT country || '-' || code AS point_code,
           if(count(DISTINCT type) = 2, 'BOTH', min(type)) AS point_type
    FROM pickup_locations
    WHERE type IN ('PUDO', 'LOCKER')
    GROUP BY ALL
),
deliveries AS (
    SELECT numero_colis, min(event_date)::DATE AS delivered_on
    FROM events
    WHERE event_type = 'ParcelDelivered'
    GROUP BY ALL
),
amounts AS (
    SELECT numero_colis, sum(montant_centimes) AS cents
    FROM (SELECT DISTINCT * FROM billing)
    GROUP BY ALL
)
SELECT
    numero_colis, marque, nullif(upper(trim(email_expediteur, ' ')), '') AS sender_key,
    recipient_key, point_code, point_type, delivered_on, coalesce(cents, 0)::BIGINT AS amount_cents
FROM known
LEFT JOIN parcels USING (numero_colis)
LEFT JOIN recipients USING (numero_colis)
LEFT JOIN points USING (numero_colis)
LEFT JOIN kinds USING (point_code)
LEFT JOIN deliveries USING (numero_colis)
LEFT JOIN amounts USING (numero_colis)
WHERE numero_colis IS NOT NULL
