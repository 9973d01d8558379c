SELECT message_id, idfast, dateannonce, modelivraisoncode, body ->> '$.lirem' AS point_remise,
       body ->> '$.livraison.pays' AS pays_livraison
FROM ({{announcement_messages}})
WHERE idfast IS NOT NULL
