-- The opted-in web users of the French market, with their billing address.
SELECT web_users.*, postal_code, country_code, upper(trim(email, ' ')) AS address
FROM web_users
LEFT JOIN addresses ON addresses.id = billing_address_id
WHERE is_email_optin
  AND if(country_code IS NULL, contains(upper(language), 'FR'), country_code = 'FR')
