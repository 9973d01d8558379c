SELECT
    message_id,
    CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN idfast IS NULL THEN 'no_id'
        WHEN numeroexpedition IS NULL THEN 'no_number'
        WHEN marquetech IS NULL THEN 'no_brand'
        WHEN dateannonce IS NULL THEN 'bad_date'
    END AS reason,
    doc,
    announcements.loaded_at
FROM announcements
LEFT JOIN ({{announcement_messages}}) USING (message_id)
WHERE reason IS NOT NULL
