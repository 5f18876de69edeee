-- Nodes per UTC day by the quartile band of their last price of the day.
WITH r AS (SELECT lower(trim(dproc)) AS node, CAST(DATE '1970-01-01' + CAST(floor(createdAt / 86400) AS INTEGER) AS DATE) AS day, minPrice, dpRequestId FROM dp_requests WHERE createdAt <> 0),
ranks AS (SELECT day, minPrice, row_number() OVER (PARTITION BY day ORDER BY minPrice) AS k, count(*) OVER (PARTITION BY day) AS n FROM r),
limits AS (SELECT day, b.band, max(minPrice) FILTER (k = (b.band * n + 3) // 4) AS up_to FROM ranks, (SELECT unnest([1, 2, 3, 4]) AS band) b GROUP BY day, b.band),
last AS (SELECT day, node, arg_max(minPrice, dpRequestId) AS price FROM r GROUP BY day, node),
placed AS (SELECT l.day, l.node, min(q.band) AS band FROM last l JOIN limits q ON q.day = l.day AND l.price <= q.up_to GROUP BY l.day, l.node)
SELECT q.day, q.band::INTEGER AS band, q.up_to, count(p.node)::BIGINT AS nodes
FROM limits q LEFT JOIN placed p ON p.day = q.day AND p.band = q.band GROUP BY q.day, q.band, q.up_to
