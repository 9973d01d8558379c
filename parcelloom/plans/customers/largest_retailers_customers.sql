-- The customers whose overlap `approx_retailer_overlap` estimates.
SELECT codeenseigne, list(DISTINCT email_key) AS customers
FROM ({{announcement_messages}})
WHERE codeenseigne IS NOT NULL AND email_key IS NOT NULL
GROUP BY codeenseigne
ORDER BY count(*) DESC, codeenseigne
LIMIT 20
