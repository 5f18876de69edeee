-- Maximal runs of missing indexes between the stored minimum and maximum.
WITH ids AS (SELECT DISTINCT dpRequestId AS v FROM dp_requests),
n AS (SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM ids)
SELECT v + 1 AS first_id, nv - 1 AS last_id, nv - v - 1 AS length FROM n WHERE nv - v > 1
