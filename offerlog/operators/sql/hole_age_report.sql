-- Every missing index against every run that could have found it.
WITH known AS (
  SELECT started_at, CASE WHEN from_zero THEN 0 ELSE min(dpRequestId) END AS floor, max(dpRequestId) AS top
  FROM sync_runs JOIN dp_requests ON local_created_at < epoch(started_at)
  GROUP BY run_id, started_at, from_zero),
missing AS (
  SELECT unnest(range(min(dpRequestId), max(dpRequestId))) AS i FROM dp_requests
  EXCEPT SELECT dpRequestId FROM dp_requests)
SELECT i AS dpRequestId, count(started_at) AS runs_missing, min(started_at) AS first_missing,
       (epoch_us((SELECT max(started_at) FROM sync_runs)) - epoch_us(min(started_at))) // 1000000 AS age_seconds
FROM missing LEFT JOIN known ON floor <= i AND i < top
GROUP BY i
