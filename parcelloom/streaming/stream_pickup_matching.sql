SELECT announced.message_id AS announcement_id, scans.message_id AS scan_id, id_expedition,
       dateannonce, scanned_at AS picked_up_at
FROM ({{announcement_messages}}) announced
JOIN ({{scan_messages}}) scans ON id_expedition = idfast AND code = 'PEC'
WHERE scanned_at BETWEEN dateannonce AND dateannonce + INTERVAL 14 DAY
