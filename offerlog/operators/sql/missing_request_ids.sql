-- Every missing index between the stored minimum and maximum.
WITH b AS (SELECT min(dpRequestId) AS lo, max(dpRequestId) AS hi FROM dp_requests),
s AS (SELECT unnest(generate_series(lo, hi)) AS dpRequestId FROM b WHERE lo IS NOT NULL)
SELECT dpRequestId FROM s WHERE dpRequestId NOT IN (SELECT dpRequestId FROM dp_requests)
