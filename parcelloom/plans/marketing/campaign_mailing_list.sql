SELECT DISTINCT ON (email_key)
    email_key, contact_id, first_name, postal_code, day AS date_optin,
    count(*) OVER (PARTITION BY email_key) AS records
FROM ({{reachable_records}})
WHERE length(email_key) <= 254
  AND NOT regexp_matches(email_key, '[ \t]')
  AND regexp_full_match(email_key, '[^@]+@([^@.]+\.)+[^@.]+')
ORDER BY day DESC NULLS LAST, file_name DESC, line_no DESC
