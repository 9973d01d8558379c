-- DuckDB measures edit distance in bytes, so that only narrows the pairs down.
WITH optouts AS (SELECT DISTINCT email_key AS b FROM ({{optout_records}})),
optins AS (SELECT email_key AS a FROM ({{optin_records}}) EXCEPT FROM optouts),
positions AS (
    SELECT a, b, unnest(generate_series(1, greatest(length(a), length(b)))) AS i
    FROM optins, optouts
    WHERE abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4
)
SELECT DISTINCT
    a AS optin_key,
    b AS optout_key,
    CASE
        WHEN a[i:] = b[i + 1:] THEN 'insert'
        WHEN a[i + 1:] = b[i:] THEN 'delete'
        WHEN a[i + 1:] = b[i + 1:] THEN 'replace'
    END AS edit
FROM positions
WHERE left(a, i - 1) = left(b, i - 1) AND edit IS NOT NULL
