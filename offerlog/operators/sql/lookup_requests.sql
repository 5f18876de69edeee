-- Whether each fetched index is already stored.
SELECT f.dpRequestId, f.dpRequestId IN (SELECT dpRequestId FROM dp_requests) AS found
FROM (SELECT DISTINCT dpRequestId FROM fetched_records) f
