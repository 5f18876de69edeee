-- Nodes by the UTC day of their first request, with the running total.
WITH f AS (SELECT lower(trim(dproc)) AS node, min(createdAt) AS t FROM dp_requests WHERE createdAt <> 0 GROUP BY 1),
d AS (SELECT CAST(DATE '1970-01-01' + CAST(floor(t / 86400) AS INTEGER) AS DATE) AS day, count(*) AS n FROM f
      GROUP BY 1)
SELECT day, n::BIGINT AS new_nodes, (sum(n) OVER (ORDER BY day))::BIGINT AS cumulative_nodes FROM d
