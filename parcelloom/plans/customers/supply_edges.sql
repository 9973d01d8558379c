-- The graph that `sender_influence_rank` ranks.
SELECT email_key AS recipient, upper(trim(email_expediteur, ' ')) AS sender,
       count(DISTINCT numero_colis) AS weight
FROM ({{delivery_rows}})
JOIN parcels USING (numero_colis)
WHERE sender <> '' AND sender <> recipient
GROUP BY ALL
