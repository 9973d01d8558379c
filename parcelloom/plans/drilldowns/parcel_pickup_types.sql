SELECT DISTINCT ON (numero_colis) numero_colis, type_point_retrait
FROM parcel_events
WHERE evenement = 'ColisLivre' AND type_point_retrait IN ('REL', 'APM')
  AND first_event_date >= '2022-10-31'
ORDER BY type_point_retrait
