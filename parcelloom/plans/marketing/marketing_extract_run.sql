SELECT 'optin' AS "extract", 1 AS file_count, 6 AS column_count, count(*) AS row_count
FROM ({{clean_optin_list}})
UNION ALL
SELECT 'web_audience', 1, 21, count(*) FROM ({{web_audience_segments}})
