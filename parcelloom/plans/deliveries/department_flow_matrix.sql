WITH flows AS (
    SELECT sender_country AS from_country, sender_postal_code[:2] AS from_department,
           recipient_country AS to_country, department AS to_department,
           count(DISTINCT numero_colis) AS parcel_count
    FROM ({{delivery_rows}})
    WHERE numero_colis IS NOT NULL AND department IS NOT NULL
      AND NOT starts_with(sender_postal_code, '@')
    GROUP BY ALL
)
SELECT * EXCLUDE (total), (20000 * parcel_count + total) // (2 * total) / 100 AS percentage
FROM (
    SELECT *, sum(parcel_count) OVER (PARTITION BY from_country, from_department) AS total
    FROM flows
)
