SELECT 'latest_announcements' AS stage, count(*) AS row_count,
       count(DISTINCT idfast) AS distinct_keys
FROM ({{latest_announcements}})
UNION ALL
SELECT 'picked_up_shipments', count(*), count(DISTINCT idfast) FROM ({{picked_up_shipments}})
UNION ALL
SELECT 'customer_first_activity', count(*), count(DISTINCT email) FROM ({{customer_first_activity}})
UNION ALL
SELECT 'customer_cohorts', count(*), count(DISTINCT email) FROM ({{customer_cohorts}})
