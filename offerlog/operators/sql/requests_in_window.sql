-- Stored requests strictly inside 2025-03-07 UTC.
SELECT * FROM dp_requests WHERE createdAt > 1741305600 AND createdAt < 1741392000
