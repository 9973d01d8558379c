SELECT email_key, min(day) AS first_optout, max(day) AS last_optout, count(*) AS requests,
       list_sort(list_distinct(list(motif))) AS motifs
FROM ({{optout_records}})
WHERE email_key IS NOT NULL
GROUP BY email_key
