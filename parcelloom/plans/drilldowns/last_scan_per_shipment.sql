SELECT DISTINCT ON (id_expedition) id_expedition, code, scanned_at, site
FROM ({{scan_messages}})
ORDER BY scanned_at DESC, message_id DESC
