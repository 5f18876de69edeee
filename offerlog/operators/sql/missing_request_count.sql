-- Largest stored row id minus the number of stored rows.
SELECT (coalesce(max(id), 0) - count(*))::BIGINT AS missing_count FROM dp_requests
