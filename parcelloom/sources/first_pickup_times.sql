-- Each shipment's earliest carrier pickup.
SELECT id_expedition, min(scanned_at) AS first_pickup
FROM ({{scan_messages}})
WHERE code = 'PEC'
GROUP BY id_expedition
