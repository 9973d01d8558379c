SELECT file_name, line_no, contact_id, email, first_name, postal_code, date_optin, source
FROM ({{reachable_records}})
