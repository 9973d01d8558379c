-- The run date is the last of a long month, so every month begun by then is also complete.
WITH users AS ({{french_subscribers}}),
usage AS (
    SELECT id, count(numero_colis) AS parcel_rows, bool_or(COLUMNS('^has_')),
           max(creation_date)::DATE AS last_parcel_date,
           date_diff('month', last_parcel_date, DATE '2024-10-31') AS age
    FROM users
    JOIN ({{active_routes}}) ON address = upper(trim(recipient_email, ' '))
    GROUP BY id
)
SELECT
    id, nullif(upper(title), '') AS civility, last_name, first_name, lower(email) AS email,
    phone, language, if(parcel_rows = 0, 'Prospect', 'Client') AS user_type,
    postal_code, country_code, is_inactive IS NOT TRUE AS is_active,
    business_id IS NOT NULL AS is_business_account,
    favorite_pickup_code, point_type AS favorite_pickup_type,
    COLUMNS('^has_'), last_parcel_date,
    coalesce(segment, 'Prospect') AS usage_recency_segment,
    (age <= 12 AND NOT is_business_account) IS TRUE AS active_optin_12mo
FROM users
JOIN usage USING (id)
LEFT JOIN ({{typed_points}})
    ON point_code = favorite_pickup_code AND point_type IN ('PUDO', 'LOCKER')
LEFT JOIN ({{recency_segments}}) segments ON age BETWEEN segments.least AND segments.most
