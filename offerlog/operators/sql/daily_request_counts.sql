-- Requests, distinct nodes and the busiest node's share per UTC day.
WITH p AS (SELECT CAST(DATE '1970-01-01' + CAST(floor(createdAt / 86400) AS INTEGER) AS DATE) AS day, lower(trim(dproc)) AS node, count(*) AS n FROM dp_requests WHERE createdAt <> 0
           GROUP BY 1, 2)
SELECT day, sum(n)::BIGINT AS requests, count(*)::BIGINT AS nodes, max(n) / sum(n)::DOUBLE AS hot_share
FROM p GROUP BY day
