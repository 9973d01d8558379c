SELECT id, if(count(numero_colis) = 0, 'Prospect', 'Client') AS user_type,
       (max(creation_date) >= '2023-10-01' AND business_id IS NULL) IS TRUE AS active_consumer
FROM web_users
LEFT JOIN ({{active_rows}}) ON email_key = upper(trim(email, ' '))
GROUP BY id, business_id
