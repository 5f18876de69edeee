-- Fetched records with storage defaults for absent fields.
SELECT batch_id, dpRequestId, coalesce(dproc, '') AS dproc, coalesce(cpuRequest, 0) AS cpuRequest,
       coalesce(memoryRequest, 0) AS memoryRequest, coalesce(storageRequest, 0) AS storageRequest,
       coalesce(bandwidthRequest, 0) AS bandwidthRequest, coalesce(duration, 0) AS duration,
       coalesce(minPrice, 0) AS minPrice, coalesce(status, 0) AS status, coalesce(createdAt, 0) AS createdAt,
       coalesce(local_created_at, 1741996800) AS local_created_at
FROM fetched_records
