-- The records of the opt-in files.
WITH split AS (
    SELECT file_name, line_no, [
        nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM optin_lines
    WHERE line_no <> 1 AND line <> ''
)
SELECT
    file_name,
    line_no,
    len(fields) AS field_count,
    fields[1] AS contact_id,
    fields[2] AS email,
    fields[3] AS first_name,
    fields[4] AS postal_code,
    fields[5] AS date_optin,
    fields[6] AS source,
    nullif(upper(trim(email, ' ')), '') AS email_key,
    try_cast(regexp_extract(date_optin, '^\d{4}-\d\d-\d\d$') AS DATE) AS day
FROM split
