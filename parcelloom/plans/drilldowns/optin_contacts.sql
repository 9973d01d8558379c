SELECT contact_id, email, first_name, postal_code, date_optin, source FROM ({{optin_records}})
