SELECT annee, mois, email_expediteur, band AS segment_etiquettes
FROM (
    SELECT annee, mois, email_expediteur, count(*) AS n FROM ({{label_combinations}}) GROUP BY ALL
)
JOIN ({{volume_bands}}) bands ON n BETWEEN bands.least AND bands.most
