-- The older summary in report layout with ISO times in UTC.
SELECT id, dpRequestId, dproc, cpuRequest, memoryRequest, storageRequest, bandwidthRequest, duration, minPrice,
       status, CASE WHEN createdAt = 0 THEN '0' ELSE strftime(make_timestamp(createdAt * 1000000), '%Y-%m-%dT%H:%M:%S') END AS createdAt, CASE WHEN updated_at = 0 THEN '0' ELSE strftime(make_timestamp(updated_at * 1000000), '%Y-%m-%dT%H:%M:%S') END AS updated_at
FROM dp_unique_requests
