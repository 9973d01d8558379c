SELECT phone, count(*) AS user_count
FROM (SELECT translate(phone, ' .', '') AS phone FROM web_users)
WHERE phone <> ''
GROUP BY phone
HAVING user_count > 1
