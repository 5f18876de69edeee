-- Ingest delay statistics per UTC event day.
SELECT CAST(DATE '1970-01-01' + CAST(floor(createdAt / 86400) AS INTEGER) AS DATE) AS day, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE local_created_at - createdAt > 86400)::BIGINT AS late_requests,
       max(local_created_at - createdAt) AS max_lag,
       count(*) FILTER (WHERE local_created_at - createdAt < 0)::BIGINT AS negative_lag
FROM dp_requests WHERE createdAt <> 0 GROUP BY 1
