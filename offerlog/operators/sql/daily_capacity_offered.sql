-- Resources per UTC day from each active node's last offer of the day.
WITH last AS (
  SELECT CAST(DATE '1970-01-01' + CAST(floor(createdAt / 86400) AS INTEGER) AS DATE) AS day, lower(trim(dproc)) AS node,
         arg_max(cpuRequest, dpRequestId) AS c, arg_max(memoryRequest, dpRequestId) AS m,
         arg_max(storageRequest, dpRequestId) AS s, arg_max(bandwidthRequest, dpRequestId) AS b
  FROM dp_requests WHERE createdAt <> 0 GROUP BY 1, 2)
SELECT day, count(*)::BIGINT AS nodes, sum(c)::BIGINT AS cpu, sum(m)::BIGINT AS memory, sum(s)::BIGINT AS storage,
       sum(b)::BIGINT AS bandwidth
FROM last GROUP BY day
