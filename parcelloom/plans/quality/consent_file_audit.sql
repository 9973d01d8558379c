WITH lines AS (
    SELECT 'optin' AS list_name, l.*, email_key, field_count - 6 AS surplus,
           'contact_id,email,first_name,postal_code,date_optin,source' AS header
    FROM optin_lines l
    LEFT JOIN ({{optin_records}}) USING (file_name, line_no)
    UNION ALL
    SELECT 'optout', l.*, email_key, field_count - 3, 'email_optout;date_optout;motif'
    FROM optout_lines l
    LEFT JOIN ({{optout_records}}) USING (file_name, line_no)
)
SELECT
    list_name,
    file_name,
    bool_or(line_no = 1 AND line = header) IS TRUE AS header_ok,
    count(*) FILTER (line_no <> 1 AND coalesce(line, '') = '') AS blank_lines,
    count(surplus) AS records,
    count(*) FILTER (surplus < 0) AS short_records,
    count(*) FILTER (surplus > 0) AS long_records,
    count(surplus) FILTER (email_key IS NULL) AS no_address,
    count(DISTINCT email_key) AS distinct_addresses
FROM lines
GROUP BY ALL
