-- The rows of `pseudonymous_activity_export`, with the addresses that its tokens stand for.
SELECT numero_colis, marque, date_trunc('month', min(event_date))::DATE AS month,
       nullif(upper(trim(email_expediteur, ' ')), '') AS sender, min(email_key) AS recipient
FROM parcels
JOIN ({{delivery_rows}}) USING (numero_colis)
WHERE event_date IS NOT NULL
GROUP BY ALL
