-- The recomputed summary plus older rows of addresses it lacks.
WITH new AS (SELECT max(id) AS id, max(dpRequestId) AS dpRequestId, lower(trim(dproc)) AS dproc,
           arg_max(cpuRequest, dpRequestId) AS cpuRequest, arg_max(memoryRequest, dpRequestId) AS memoryRequest,
           arg_max(storageRequest, dpRequestId) AS storageRequest, arg_max(bandwidthRequest, dpRequestId) AS bandwidthRequest,
           arg_max(duration, dpRequestId) AS duration, arg_max(minPrice, dpRequestId) AS minPrice,
           max(status) AS status, arg_max(createdAt, dpRequestId) AS createdAt,
           arg_max(local_created_at, dpRequestId) AS local_created_at,
           max(createdAt) AS updated_at, count(*) AS nodes_count
    FROM dp_requests GROUP BY lower(trim(dproc))),
old AS (SELECT * EXCLUDE (r) FROM (
          SELECT id, dpRequestId, lower(trim(dproc)) AS dproc, cpuRequest, memoryRequest, storageRequest,
                 bandwidthRequest, duration, minPrice, status, createdAt, local_created_at, updated_at, nodes_count,
                 row_number() OVER (PARTITION BY lower(trim(dproc))
                                    ORDER BY updated_at DESC, dpRequestId DESC, nodes_count DESC, id DESC) AS r
          FROM dp_unique_requests) WHERE r = 1)
SELECT * FROM new UNION ALL SELECT * FROM old WHERE dproc NOT IN (SELECT dproc FROM new)
