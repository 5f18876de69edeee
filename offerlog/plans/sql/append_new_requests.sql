-- Shaped first deliveries of the fetched indexes the store lacks.
WITH winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dpRequestId ORDER BY local_created_at ASC NULLS FIRST, batch_id ASC NULLS FIRST, dproc ASC NULLS FIRST, cpuRequest ASC NULLS FIRST, memoryRequest ASC NULLS FIRST, storageRequest ASC NULLS FIRST, bandwidthRequest ASC NULLS FIRST, duration ASC NULLS FIRST, minPrice ASC NULLS FIRST, status ASC NULLS FIRST, createdAt ASC NULLS FIRST) AS r FROM fetched_records)
  WHERE r = 1 AND dpRequestId NOT IN (SELECT dpRequestId FROM dp_requests)),
added AS (SELECT dpRequestId + 1 AS id, dpRequestId, lower(trim(coalesce(dproc, ''))) AS dproc,
       coalesce(cpuRequest, 0) AS cpuRequest, coalesce(memoryRequest, 0) AS memoryRequest,
       coalesce(storageRequest, 0) AS storageRequest, coalesce(bandwidthRequest, 0) AS bandwidthRequest,
       coalesce(duration, 0) AS duration, coalesce(minPrice, 0) AS minPrice, coalesce(status, 0) AS status,
       coalesce(createdAt, 0) AS createdAt, local_created_at FROM winners)
SELECT * FROM added
