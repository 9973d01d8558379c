SELECT
    codeenseigne,
    role,
    count(kept) AS accepted,
    count(*) FILTER (kept IS NULL AND coalesce(one, two) IS NOT NULL) AS rejected,
    count(*) FILTER (one IS NULL AND two IS NULL) AS absent
FROM ({{announcement_phones}})
GROUP BY ALL
