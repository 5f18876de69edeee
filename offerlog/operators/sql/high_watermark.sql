-- Largest stored log index and row id.
SELECT max(dpRequestId) AS max_dpRequestId, max(id) AS max_id FROM dp_requests
