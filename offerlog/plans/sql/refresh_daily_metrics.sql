-- Daily metrics computed afresh from the store after appending the fetched indexes it lacked.
WITH winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dpRequestId ORDER BY local_created_at, batch_id, dproc NULLS FIRST, cpuRequest NULLS FIRST, memoryRequest NULLS FIRST, storageRequest NULLS FIRST, bandwidthRequest NULLS FIRST, duration NULLS FIRST, minPrice NULLS FIRST, status NULLS FIRST, createdAt NULLS FIRST) AS r FROM fetched_records)
  WHERE r = 1 AND dpRequestId NOT IN (SELECT dpRequestId FROM dp_requests)),
store AS (
  SELECT dproc, createdAt, 0 AS new FROM dp_requests
  UNION ALL SELECT coalesce(dproc, ''), coalesce(createdAt, 0), 1 FROM winners),
timed AS (
  SELECT CAST(DATE '1970-01-01' + CAST(floor(createdAt / 86400) AS INTEGER) AS DATE) AS day, lower(trim(dproc)) AS node, new
  FROM store WHERE createdAt <> 0),
firsts AS (SELECT day, count(*) AS n FROM (SELECT node, min(day) AS day FROM timed GROUP BY node) GROUP BY day)
SELECT day, count(*) AS requests, count(DISTINCT node) AS nodes, coalesce(any_value(n), 0) AS new_nodes, CAST(sum(new) AS BIGINT) AS added
FROM timed LEFT JOIN firsts USING (day) GROUP BY day
