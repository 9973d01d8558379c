SELECT id_expedition, min(scanned_at) AS date_premier_pec,
       first(site ORDER BY scanned_at, message_id) AS site,
       count(DISTINCT scanned_at) AS pickup_scans
FROM ({{scan_messages}})
WHERE code = 'PEC'
GROUP BY id_expedition
