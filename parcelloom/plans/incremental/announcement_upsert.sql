SELECT DISTINCT ON (idfast)
    idfast, message_id, dateannonce, email_destinataire, modelivraisoncode, point_remise,
    count(*) OVER (PARTITION BY idfast) AS messages
FROM ({{announcement_messages}})
WHERE complete
ORDER BY dateannonce DESC, message_id DESC
