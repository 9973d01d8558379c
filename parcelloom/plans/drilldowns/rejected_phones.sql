SELECT one AS telephone1, two AS telephone2, count(*) AS occurrences
FROM ({{announcement_phones}})
WHERE kept IS NULL AND coalesce(one, two) IS NOT NULL
GROUP BY ALL
