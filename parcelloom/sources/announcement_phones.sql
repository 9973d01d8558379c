-- Both parties of every announcement, with their two cleaned phones and the one that is kept.
WITH phones AS (
    SELECT
        message_id,
        codeenseigne,
        role,
        translate(body -> role ->> 'telephone1', ' .', '') AS one,
        translate(body -> role ->> 'telephone2', ' .', '') AS two,
        try_cast(regexp_extract(one, '(?s)^.{4}([+-]?\d{1,38})$', 1) AS HUGEINT) AS number_one,
        try_cast(regexp_extract(two, '(?s)^.{4}([+-]?\d{1,38})$', 1) AS HUGEINT) AS number_two
    FROM ({{announcement_messages}}), (VALUES ('expediteur'), ('destinataire')) AS roles (role)
)
SELECT
    *,
    CASE
        WHEN number_one <> -number_two THEN one
        WHEN two IS NULL AND length(one) > 4 THEN one
        WHEN one IS NULL AND length(two) > 4 THEN two
    END AS kept
FROM phones
