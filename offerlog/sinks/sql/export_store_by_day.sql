-- The store with the UTC day of each request.
SELECT *, CAST(DATE '1970-01-01' + CAST(floor(createdAt / 86400) AS INTEGER) AS DATE) AS day FROM dp_requests
