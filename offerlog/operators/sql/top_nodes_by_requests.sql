-- Ten nodes with the most stored requests and their share.
WITH per AS (SELECT lower(trim(dproc)) AS dproc, count(*) AS requests FROM dp_requests GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, dproc) AS INTEGER) AS rank, dproc, requests,
       requests / (SELECT count(*) FROM dp_requests)::DOUBLE AS share
FROM per ORDER BY requests DESC, dproc LIMIT 10
