-- Each shipment's latest complete announcement in the four years up to the run date.
SELECT DISTINCT ON (idfast) *
FROM ({{announcement_messages}})
WHERE complete AND dateannonce::DATE BETWEEN '2020-11-01' AND '2024-10-31'
ORDER BY dateannonce DESC, message_id DESC
