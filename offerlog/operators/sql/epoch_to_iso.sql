-- Creation times as ISO text in UTC, 0 as '0'.
SELECT id, CASE WHEN createdAt = 0 THEN '0' ELSE strftime(make_timestamp(createdAt * 1000000), '%Y-%m-%dT%H:%M:%S') END AS created_iso FROM dp_requests
