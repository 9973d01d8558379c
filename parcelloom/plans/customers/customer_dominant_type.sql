SELECT
    email_key,
    count(DISTINCT numero_colis) FILTER (type_point_retrait = 'REL') AS rel_parcels,
    count(DISTINCT numero_colis) FILTER (type_point_retrait = 'APM') AS apm_parcels,
    if(apm_parcels >= rel_parcels, 'APM', 'REL') AS dominant_type,
    greatest(rel_parcels, apm_parcels) / (rel_parcels + apm_parcels) AS dominant_share
FROM ({{keyed_events}})
WHERE evenement = 'ColisLivre' AND first_event_date >= '2022-10-31' AND email_key IS NOT NULL
GROUP BY email_key
HAVING rel_parcels + apm_parcels > 0
