-- Smallest stored log index.
SELECT min(dpRequestId) AS min_dpRequestId FROM dp_requests
