SELECT code_client, n AS billing_lines, (20000 * n + total) // (2 * total) / 100 AS percentage
FROM (SELECT code_client, count(*) AS n, sum(n) OVER () AS total FROM billing GROUP BY code_client)
