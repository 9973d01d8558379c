WITH invoices AS (
    SELECT numero_colis, count(*) AS lines, sum(montant_centimes) AS cents,
           count(DISTINCT (code_client, date_facture, montant_centimes)) AS different_lines
    FROM billing
    GROUP BY numero_colis
)
SELECT
    parcels.numero_colis IS NOT NULL AS registered,
    marque,
    deliveries.numero_colis IS NOT NULL AS delivered,
    CASE
        WHEN lines IS NULL THEN 'unbilled'
        WHEN lines = 1 THEN 'once'
        WHEN lines > different_lines THEN 'repeated'
        ELSE 'several'
    END AS billing_state,
    count(*) AS parcel_count,
    coalesce(sum(lines), 0)::BIGINT AS billing_lines,
    coalesce(sum(cents), 0)::BIGINT AS amount_cents
FROM parcels
FULL JOIN invoices USING (numero_colis)
FULL JOIN (SELECT DISTINCT numero_colis FROM ({{delivery_rows}})) deliveries USING (numero_colis)
WHERE numero_colis IS NOT NULL
GROUP BY ALL
