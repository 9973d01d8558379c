-- The records of the opt-out files.
WITH split AS (
    SELECT file_name, line_no, [
        nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
    ] AS fields
    FROM optout_lines
    WHERE line_no <> 1 AND line <> ''
)
SELECT
    file_name,
    line_no,
    len(fields) AS field_count,
    fields[1] AS email_optout,
    fields[2] AS date_optout,
    fields[3] AS motif,
    nullif(upper(trim(email_optout, ' ')), '') AS email_key,
    try_cast(regexp_extract(date_optout, '^\d{4}-\d\d-\d\d$') AS DATE) AS day
FROM split
