-- Indexes from the stored maximum up to the latest log length, in chunks of 30.
WITH b AS (SELECT coalesce(max(dpRequestId), 0) AS start FROM dp_requests),
c AS (SELECT coalesce(max(request_count), 0) AS n FROM block_counts
      WHERE block_number = (SELECT max(block_number) FROM block_counts)),
s AS (SELECT unnest(generate_series(start, n - 1)) AS dpRequestId, start FROM b, c)
SELECT dpRequestId, CAST((dpRequestId - start) // 30 AS BIGINT) AS chunk FROM s
