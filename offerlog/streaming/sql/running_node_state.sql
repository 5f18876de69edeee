-- Per node the newest request's offer, status and time, latest time and distinct requests.
WITH d AS (SELECT DISTINCT ON (dpRequestId) * FROM dp_requests ORDER BY dpRequestId)
SELECT lower(trim(dproc)) AS dproc, max(dpRequestId) AS dpRequestId,
       arg_max(cpuRequest, dpRequestId) AS cpuRequest, arg_max(memoryRequest, dpRequestId) AS memoryRequest,
       arg_max(storageRequest, dpRequestId) AS storageRequest, arg_max(bandwidthRequest, dpRequestId) AS bandwidthRequest,
       arg_max(duration, dpRequestId) AS duration, arg_max(minPrice, dpRequestId) AS minPrice,
       arg_max(status, dpRequestId) AS status, arg_max(createdAt, dpRequestId) AS createdAt,
       max(createdAt) AS updated_at, count(*)::BIGINT AS nodes_count
FROM d GROUP BY 1
