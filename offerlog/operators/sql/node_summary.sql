-- One row per normalised address; offer columns from the request with the largest index.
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
SELECT * FROM summary
