SELECT email_key, bool_or(COLUMNS('^has_')), max(creation_date)::DATE AS last_parcel_date
FROM ({{active_routes}})
WHERE email_key IS NOT NULL
GROUP BY email_key
