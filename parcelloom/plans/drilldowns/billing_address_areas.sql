SELECT postal_code[:2] AS department, country_code AS country, count(*) AS address_count
FROM addresses
WHERE NOT starts_with(postal_code, '@')
GROUP BY ALL
