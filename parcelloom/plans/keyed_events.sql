-- The event log with each recipient's key and department.
SELECT
    *,
    nullif(upper(trim(recipient_email, ' ')), '') AS email_key,
    if(recipient_postal_code[1] = '@', NULL, recipient_postal_code[:2]) AS department
FROM parcel_events
