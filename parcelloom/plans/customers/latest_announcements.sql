WITH phones AS ({{announcement_phones}})
SELECT
    marquetech, numeroexpedition, idfast, v.codeenseigne,
    marquetech || v.codeenseigne AS clientoriginetech,
    body ->> '$.expediteur.adresse.codePostal' AS code_postal_expediteur,
    body ->> '$.expediteur.adresse.pays' AS pays_expediteur,
    body ->> '$.expediteur.email' AS email_expediteur,
    sender.one AS expediteur_telephone1,
    sender.two AS expediteur_telephone2,
    sender.kept AS expediteur_telephone,
    body ->> '$.destinataire.adresse.codePostal' AS code_postal_destinataire,
    email_destinataire,
    recipient.one AS destinataire_telephone1,
    recipient.two AS destinataire_telephone2,
    recipient.kept AS destinataire_telephone,
    modelivraisoncode,
    body ->> '$.livraison.pays' AS pays_livraison,
    strftime(dateannonce, '%Y%m%d') AS date_dpc_fk,
    dateannonce, point_remise
FROM ({{latest_versions}}) v
JOIN phones sender ON sender.message_id = v.message_id AND sender.role = 'expediteur'
JOIN phones recipient ON recipient.message_id = v.message_id AND recipient.role = 'destinataire'
