SELECT web_users.id, is_email_optin, country_code IS NULL AS by_language
FROM web_users
LEFT JOIN addresses ON addresses.id = billing_address_id
WHERE if(by_language, contains(upper(language), 'FR'), country_code = 'FR')
