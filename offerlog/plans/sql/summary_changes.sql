-- Summary rows of the store after the append that are new or differ from those before it.
WITH winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dpRequestId ORDER BY local_created_at, batch_id, dproc NULLS FIRST, cpuRequest NULLS FIRST, memoryRequest NULLS FIRST, storageRequest NULLS FIRST, bandwidthRequest NULLS FIRST, duration NULLS FIRST, minPrice NULLS FIRST, status NULLS FIRST, createdAt NULLS FIRST) AS r FROM fetched_records)
  WHERE r = 1 AND dpRequestId NOT IN (SELECT dpRequestId FROM dp_requests)),
stores AS (
  SELECT *, unnest([0, 1]) AS version FROM dp_requests
  UNION ALL SELECT dpRequestId + 1, dpRequestId, coalesce(dproc, ''), coalesce(cpuRequest, 0), coalesce(memoryRequest, 0), coalesce(storageRequest, 0),
         coalesce(bandwidthRequest, 0), coalesce(duration, 0), coalesce(minPrice, 0), coalesce(status, 0), coalesce(createdAt, 0), local_created_at, 1 FROM winners),
summaries AS (
  SELECT version, lower(trim(dproc)) AS dproc, max(id) AS id, max(dpRequestId) AS dpRequestId,
         arg_max(cpuRequest, dpRequestId) AS cpuRequest, arg_max(memoryRequest, dpRequestId) AS memoryRequest,
         arg_max(storageRequest, dpRequestId) AS storageRequest, arg_max(bandwidthRequest, dpRequestId) AS bandwidthRequest,
         arg_max(duration, dpRequestId) AS duration, arg_max(minPrice, dpRequestId) AS minPrice, max(status) AS status,
         arg_max(createdAt, dpRequestId) AS createdAt, arg_max(local_created_at, dpRequestId) AS local_created_at,
         max(createdAt) AS updated_at, count(*) AS nodes_count
  FROM stores GROUP BY version, lower(trim(dproc))),
older AS (
  SELECT lower(trim(dproc)) AS dproc, id, dpRequestId, cpuRequest, memoryRequest, storageRequest, bandwidthRequest, duration, minPrice, status,
         createdAt, local_created_at, updated_at, nodes_count
  FROM dp_unique_requests
  QUALIFY row_number() OVER (PARTITION BY lower(trim(dproc)) ORDER BY updated_at DESC, dpRequestId DESC, nodes_count DESC, id DESC) = 1),
before AS (
  SELECT * EXCLUDE (version) FROM summaries WHERE version = 0
  UNION ALL SELECT * FROM older WHERE dproc NOT IN (SELECT dproc FROM summaries WHERE version = 0)),
changed AS (SELECT * EXCLUDE (version) FROM summaries WHERE version = 1 EXCEPT SELECT * FROM before)
SELECT dproc, CASE WHEN dproc IN (SELECT dproc FROM before) THEN 'changed' ELSE 'added' END AS change, * EXCLUDE (dproc) FROM changed
