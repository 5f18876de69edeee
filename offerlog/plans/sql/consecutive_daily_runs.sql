-- What each day's run adds and reports, from the day of every index's first delivery.
WITH winners AS (
  SELECT *, local_created_at // 86400 AS d
  FROM (SELECT *, row_number() OVER (PARTITION BY dpRequestId ORDER BY local_created_at, batch_id, dproc NULLS FIRST, cpuRequest NULLS FIRST, memoryRequest NULLS FIRST, storageRequest NULLS FIRST, bandwidthRequest NULLS FIRST, duration NULLS FIRST, minPrice NULLS FIRST, status NULLS FIRST, createdAt NULLS FIRST) AS r FROM fetched_records)
  WHERE r = 1 AND dpRequestId NOT IN (SELECT dpRequestId FROM dp_requests)),
store AS (
  SELECT dpRequestId, lower(trim(dproc)) AS node, createdAt, -1 AS d FROM dp_requests
  UNION ALL SELECT dpRequestId, lower(trim(coalesce(dproc, ''))), coalesce(createdAt, 0), d FROM winners),
days AS (SELECT local_created_at // 86400 AS day, count(*) AS delivered FROM fetched_records GROUP BY 1),
known AS (SELECT node, d FROM store UNION ALL SELECT lower(trim(dproc)), -1 FROM dp_unique_requests)
SELECT CAST(DATE '1970-01-01' + CAST(day AS INTEGER) AS DATE) AS day, delivered,
       (SELECT count(*) FROM store WHERE d = day) AS added,
       (SELECT count(*) FROM store AS s WHERE d = day AND dpRequestId < (SELECT max(dpRequestId) FROM store AS e WHERE e.d < day)) AS refilled,
       (SELECT count(*) FROM store WHERE d <= day) AS stored_after,
       (SELECT count(DISTINCT node) FROM known WHERE d <= day) AS total_nodes,
       (SELECT count(DISTINCT node) FROM store WHERE d <= day AND createdAt > day * 86400 AND createdAt < (day + 1) * 86400) AS active_nodes
FROM days
