-- Every daily report: active nodes with their summary as of the day's end.
WITH r AS (SELECT lower(trim(dproc)) AS node, * FROM dp_requests),
active AS (SELECT DISTINCT node, CAST(floor(createdAt / 86400) AS BIGINT) * 86400 AS s FROM r
           WHERE createdAt % 86400 <> 0)
SELECT CAST(DATE '1970-01-01' + CAST(a.s // 86400 AS INTEGER) AS DATE) AS day, a.node AS dproc,
       max(r.dpRequestId) AS dpRequestId, max(r.status) AS status, max(r.createdAt) AS updated_at,
       count(*)::BIGINT AS nodes_count,
       arg_max(r.cpuRequest, r.dpRequestId) AS cpuRequest, arg_max(r.memoryRequest, r.dpRequestId) AS memoryRequest
FROM active a JOIN r ON r.node = a.node AND r.createdAt < a.s + 86400
GROUP BY a.s, a.node
