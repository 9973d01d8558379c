WITH uses AS (
    SELECT DISTINCT email_key, codeenseigne AS code
    FROM ({{announcement_messages}})
    WHERE codeenseigne IS NOT NULL AND email_key IS NOT NULL
),
everyone AS (SELECT count(DISTINCT email_key) AS total FROM uses),
common AS (
    SELECT uses.*
    FROM uses, everyone
    QUALIFY 200 * count(*) OVER (PARTITION BY code) >= greatest(total, 600)
),
pairs AS (
    SELECT email_key, [a.code, b.code] AS codes
    FROM common a JOIN common b USING (email_key)
    WHERE a.code < b.code
),
frequent AS (
    SELECT codes, total, count(*) AS n
    FROM (
        SELECT [code] AS codes FROM common
        UNION ALL
        SELECT codes FROM pairs
        UNION ALL
        SELECT codes || [code] FROM pairs JOIN common USING (email_key) WHERE code > codes[2]
    ), everyone
    GROUP BY codes, total
    HAVING 200 * n >= greatest(total, 600)
)
SELECT
    array_to_string(cause.codes, '+') AS antecedent,
    consequent,
    whole.n AS customers,
    whole.n / whole.total AS support,
    whole.n / cause.n AS confidence,
    confidence / (effect.n / whole.total) AS lift
FROM (SELECT *, unnest(codes) AS consequent FROM frequent) whole
JOIN frequent cause ON cause.codes = [code FOR code IN whole.codes IF code <> consequent]
JOIN frequent effect ON effect.codes = [consequent]
