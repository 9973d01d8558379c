SELECT date_trunc('month', scanned_at)::DATE AS month, code, count(*) AS messages
FROM ({{scan_messages}})
GROUP BY ALL
