-- Number of stored requests.
SELECT count(*)::BIGINT AS request_count FROM dp_requests
