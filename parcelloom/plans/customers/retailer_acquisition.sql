WITH customers AS (
    SELECT
        email_key,
        first(codeenseigne ORDER BY dateannonce, message_id) AS retailer,
        year(min(dateannonce))::INT AS first_year,
        count(DISTINCT codeenseigne) AS retailers
    FROM ({{announcement_messages}})
    WHERE codeenseigne IS NOT NULL AND dateannonce IS NOT NULL AND email_key IS NOT NULL
    GROUP BY email_key
)
SELECT
    retailer AS codeenseigne,
    first_year,
    count(DISTINCT email_key) AS customers,
    count(DISTINCT email_key) FILTER (retailers > 1) AS multi_retailer,
    count(DISTINCT email_key) FILTER (membreactif) AS with_account,
    count(DISTINCT email_key) FILTER (membreactif AND estabonneoptinmr) AS opted_in
FROM customers
LEFT JOIN accounts ON email_key = upper(trim(email, ' '))
GROUP BY ALL
