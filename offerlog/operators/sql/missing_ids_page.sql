-- The first 30 missing indexes from the stored minimum, with the next cursor.
WITH b AS (SELECT min(dpRequestId) AS lo, max(dpRequestId) AS hi FROM dp_requests),
s AS (SELECT unnest(generate_series(lo, hi)) AS dpRequestId FROM b WHERE lo IS NOT NULL),
page AS (SELECT dpRequestId FROM s WHERE dpRequestId NOT IN (SELECT dpRequestId FROM dp_requests)
         ORDER BY dpRequestId LIMIT 30)
SELECT dpRequestId, (SELECT max(dpRequestId) FROM page) + 1 AS next_cursor FROM page
