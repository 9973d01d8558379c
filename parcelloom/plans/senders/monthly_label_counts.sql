WITH counts AS (
    SELECT annee, mois, email_expediteur, count(DISTINCT labelled) AS labels
    FROM ({{label_combinations}})
    WHERE labelled = billed
    GROUP BY ALL
)
SELECT counts.*, band AS segment_etiquettes
FROM counts
JOIN ({{volume_bands}}) bands ON labels BETWEEN bands.least AND bands.most
