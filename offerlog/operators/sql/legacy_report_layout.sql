-- The active-node report with the ingest time in the updated column.
WITH summary AS (
    SELECT max(id) AS id, max(dpRequestId) AS dpRequestId, lower(trim(dproc)) AS dproc,
           arg_max(cpuRequest, dpRequestId) AS cpuRequest, arg_max(memoryRequest, dpRequestId) AS memoryRequest,
           arg_max(storageRequest, dpRequestId) AS storageRequest, arg_max(bandwidthRequest, dpRequestId) AS bandwidthRequest,
           arg_max(duration, dpRequestId) AS duration, arg_max(minPrice, dpRequestId) AS minPrice,
           max(status) AS status, arg_max(createdAt, dpRequestId) AS createdAt,
           arg_max(local_created_at, dpRequestId) AS local_created_at,
           max(createdAt) AS updated_at, count(*) AS nodes_count
    FROM dp_requests
    GROUP BY lower(trim(dproc))
)
SELECT id, dpRequestId, dproc, cpuRequest, memoryRequest, storageRequest, bandwidthRequest, duration, minPrice,
       status, CASE WHEN createdAt = 0 THEN '0' ELSE strftime(make_timestamp(createdAt * 1000000), '%Y-%m-%dT%H:%M:%S') END AS createdAt, CASE WHEN local_created_at = 0 THEN '0' ELSE strftime(make_timestamp(local_created_at * 1000000), '%Y-%m-%dT%H:%M:%S') END AS updated_at
FROM summary WHERE dproc IN (SELECT lower(trim(dproc)) FROM dp_requests WHERE createdAt > 1741305600 AND createdAt < 1741392000)
