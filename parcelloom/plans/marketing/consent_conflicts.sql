WITH optins AS ({{optin_records}}),
optouts AS (
    SELECT email_key AS address, max(day) AS last_optout FROM ({{optout_records}}) GROUP BY ALL
),
findings AS (
    SELECT
        address AS email_key,
        (SELECT count(*) FROM optins WHERE optins.email_key = address) AS optin_records,
        (
            SELECT count(*) FROM web_users
            WHERE is_email_optin AND upper(trim(email, ' ')) = address
        ) AS optin_web_users,
        (
            SELECT count(*) FROM accounts
            WHERE estabonneoptinmr AND membreactif AND upper(trim(email, ' ')) = address
        ) AS optin_accounts,
        last_optout,
        (SELECT max(day) FROM optins WHERE optins.email_key = address) AS last_optin
    FROM optouts
)
SELECT *, (last_optin > last_optout) IS TRUE AS resubscribed
FROM findings
WHERE optin_records + optin_web_users + optin_accounts > 0
