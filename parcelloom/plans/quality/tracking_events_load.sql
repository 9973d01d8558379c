SELECT id_expedition, code, scanned_at, site, count(*) AS messages, min(loaded_at) AS first_loaded
FROM ({{scan_messages}})
GROUP BY ALL
