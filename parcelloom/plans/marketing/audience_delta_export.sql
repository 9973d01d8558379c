WITH latest_optins AS (
    SELECT DISTINCT ON (run_date, email_key) *
    FROM ({{optin_records}}), (VALUES (DATE '2023-10-31'), (DATE '2024-10-31')) AS runs (run_date)
    WHERE email_key IS NOT NULL AND day <= run_date
    ORDER BY day DESC, file_name DESC, line_no DESC
),
audiences AS (
    SELECT *
    FROM latest_optins i
    ANTI JOIN ({{optout_records}}) o
        ON o.email_key = i.email_key AND o.day BETWEEN i.day AND run_date
)
SELECT
    email_key,
    CASE
        WHEN a.run_date IS NULL THEN 'add'
        WHEN b.run_date IS NULL THEN 'remove'
        WHEN (a.first_name, a.postal_code, a.source)
            IS DISTINCT FROM (b.first_name, b.postal_code, b.source) THEN 'update'
    END AS action,
    b.first_name, b.postal_code, b.source
FROM (FROM audiences WHERE run_date = '2023-10-31') a
FULL JOIN (FROM audiences WHERE run_date = '2024-10-31') b USING (email_key)
WHERE action IS NOT NULL
