-- Defaults, then values clamped to the narrow storage ranges, with a flag.
WITH d AS (
  SELECT batch_id, dpRequestId, coalesce(dproc, '') AS dproc, coalesce(cpuRequest, 0) AS cpuRequest,
         coalesce(memoryRequest, 0) AS memoryRequest, coalesce(storageRequest, 0) AS storageRequest,
         coalesce(bandwidthRequest, 0) AS bandwidthRequest, coalesce(duration, 0) AS duration,
         coalesce(minPrice, 0) AS minPrice, coalesce(status, 0) AS status, coalesce(createdAt, 0) AS createdAt,
         local_created_at
  FROM fetched_records)
SELECT batch_id, dpRequestId, dproc,
       CAST(least(greatest(cpuRequest, 0), 255) AS INTEGER) AS cpuRequest,
       CAST(least(greatest(memoryRequest, 0), 255) AS INTEGER) AS memoryRequest,
       CAST(least(greatest(storageRequest, 0), 255) AS INTEGER) AS storageRequest,
       CAST(least(greatest(bandwidthRequest, 0), 255) AS INTEGER) AS bandwidthRequest,
       CAST(least(greatest(duration, 0), 255) AS INTEGER) AS duration,
       CAST(least(greatest(minPrice, 0), 255) AS INTEGER) AS minPrice,
       CAST(least(greatest(status, 0), 255) AS BIGINT) AS status,
       CAST(least(greatest(createdAt, -2147483648), 2147483647) AS BIGINT) AS createdAt,
       CAST(least(greatest(local_created_at, 0), 4294967295) AS BIGINT) AS local_created_at,
       coalesce(cpuRequest < 0 OR cpuRequest > 255 OR memoryRequest < 0 OR memoryRequest > 255 OR storageRequest < 0 OR storageRequest > 255 OR bandwidthRequest < 0 OR bandwidthRequest > 255 OR duration < 0 OR duration > 255 OR minPrice < 0 OR minPrice > 255 OR status < 0 OR status > 255 OR createdAt < -2147483648 OR createdAt > 2147483647 OR local_created_at < 0 OR local_created_at > 4294967295, false) AS was_clamped
FROM d
