SELECT date_trunc('month', date_facture)::DATE AS month, code_client,
       coalesce(sum(montant_centimes), 0)::BIGINT AS amount_cents
FROM (SELECT DISTINCT * FROM billing)
GROUP BY ALL
