-- Distinct nodes per UTC day, midnight requests counted for no day.
SELECT CAST(DATE '1970-01-01' + CAST(floor(createdAt / 86400) AS INTEGER) AS DATE) AS day, count(DISTINCT lower(trim(dproc)))::BIGINT AS active_nodes
FROM dp_requests WHERE createdAt % 86400 <> 0 GROUP BY 1
