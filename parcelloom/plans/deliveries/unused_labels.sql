WITH labelled AS (
    SELECT DISTINCT ON (numero_colis) numero_colis, id_utilisateur, date_creation AS labelled_at
    FROM shipments
    WHERE numero_colis IS NOT NULL
    ORDER BY date_creation DESC NULLS LAST, id_envoi DESC
),
handed_in AS (
    SELECT numero_colis
    FROM parcel_events
    WHERE event_type IN (
        'ParcelPickedUp', 'InTransit', 'ParcelAvailable', 'ParcelDelivered', 'ParcelReturned'
    )
),
cancellations AS (
    SELECT DISTINCT numero_colis, event_type FROM parcel_events WHERE event_type = 'ParcelCancelled'
)
SELECT
    numero_colis, id_utilisateur, labelled_at,
    coalesce(sum(montant_centimes), 0)::BIGINT AS amount_cents,
    event_type IS NOT NULL AS cancelled
FROM labelled
ANTI JOIN handed_in USING (numero_colis)
LEFT JOIN cancellations USING (numero_colis)
LEFT JOIN (SELECT DISTINCT * FROM billing) USING (numero_colis)
WHERE labelled_at <= '2024-10-01'
GROUP BY ALL
