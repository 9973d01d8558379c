SELECT contact_id, email, first_name, postal_code, date_optin, source
FROM ({{optin_records}})
WHERE upper(trim(email, ' '))
    <> ALL (SELECT upper(trim(email_optout, ' ')) FROM ({{optout_records}}))
