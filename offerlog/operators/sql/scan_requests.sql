-- The stored table as it is.
SELECT * FROM dp_requests
