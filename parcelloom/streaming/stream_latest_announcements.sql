SELECT idfast, message_id, dateannonce, marquetech, codeenseigne, email_destinataire,
       modelivraisoncode, point_remise
FROM ({{latest_versions}})
