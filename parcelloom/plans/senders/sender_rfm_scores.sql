WITH labelled AS (
    SELECT id_utilisateur, numero_colis, max(date_creation)::DATE AS day
    FROM shipments
    JOIN web_users ON id = id_utilisateur AND NOT est_pro
    WHERE numero_colis IS NOT NULL AND date_creation BETWEEN '2021-10-31' AND '2024-10-31'
    GROUP BY ALL
),
senders AS (
    SELECT
        id_utilisateur,
        (DATE '2024-10-31' - max(day))::INT AS recency_days,
        count(DISTINCT numero_colis) AS parcel_count,
        coalesce(sum(montant_centimes), 0)::BIGINT AS amount_cents
    FROM labelled
    LEFT JOIN (SELECT DISTINCT * FROM billing) USING (numero_colis)
    GROUP BY id_utilisateur
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY parcel_count) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY amount_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM senders
