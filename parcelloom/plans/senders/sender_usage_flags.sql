SELECT
    upper(trim(email_expediteur, ' ')) AS email_key,
    count(DISTINCT numero_colis) AS parcel_count,
    bool_or(COLUMNS('^has_'))
FROM parcels
JOIN ({{active_routes}}) USING (numero_colis)
WHERE trim(email_expediteur, ' ') <> ''
GROUP BY 1
