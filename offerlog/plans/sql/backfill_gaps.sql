-- Every hole with whether this run can refill it and the calls made for it.
WITH b AS (SELECT min(dpRequestId) AS lo, max(dpRequestId) AS hi FROM dp_requests),
holes AS (SELECT unnest(generate_series(lo, hi)) AS dpRequestId FROM b WHERE lo IS NOT NULL
          EXCEPT SELECT dpRequestId FROM dp_requests),
ok AS (SELECT DISTINCT ON (call_id) * FROM rpc_calls WHERE outcome = 'ok' ORDER BY call_id),
good AS (SELECT * FROM ok WHERE coalesce(regexp_full_match(payload, '0x[0-9a-fA-F]{576}') AND (substr(substr(payload, 3, 64), 1, 24) = repeat('0', 24)) AND (substr(substr(payload, 67, 64), 1, 62) = repeat('0', 62)) AND (substr(substr(payload, 131, 64), 1, 62) = repeat('0', 62)) AND (substr(substr(payload, 195, 64), 1, 62) = repeat('0', 62)) AND (substr(substr(payload, 259, 64), 1, 62) = repeat('0', 62)) AND (substr(substr(payload, 387, 64), 1, 62) = repeat('0', 62)) AND (substr(substr(payload, 323, 64), 1, 60) = repeat('0', 60)) AND (substr(substr(payload, 451, 64), 1, 48) = repeat('0', 48) AND substr(substr(payload, 451, 64), 49, 1) IN ('0','1','2','3','4','5','6','7')) AND (substr(substr(payload, 515, 64), 1, 56) = repeat('0', 56)), false)),
calls_decoded AS (
  SELECT dpRequestId, '0x' || lower(substr(substr(payload, 3, 64), 25, 40)) AS dproc,
         CAST(('0x' || substr(substr(payload, 67, 64), 49, 16))::UBIGINT AS INTEGER) AS cpuRequest,
         CAST(('0x' || substr(substr(payload, 131, 64), 49, 16))::UBIGINT AS INTEGER) AS memoryRequest,
         CAST(('0x' || substr(substr(payload, 195, 64), 49, 16))::UBIGINT AS INTEGER) AS storageRequest,
         CAST(('0x' || substr(substr(payload, 259, 64), 49, 16))::UBIGINT AS INTEGER) AS bandwidthRequest,
         CAST(('0x' || substr(substr(payload, 323, 64), 49, 16))::UBIGINT AS INTEGER) AS duration,
         CAST(('0x' || substr(substr(payload, 387, 64), 49, 16))::UBIGINT AS INTEGER) AS minPrice,
         CAST(('0x' || substr(substr(payload, 451, 64), 49, 16))::UBIGINT AS BIGINT) AS status,
         CAST(('0x' || substr(substr(payload, 515, 64), 49, 16))::UBIGINT AS BIGINT) AS createdAt,
         CAST(floor(epoch(called_at)) AS BIGINT) AS local_created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY dpRequestId ORDER BY called_at DESC, call_id DESC) AS r FROM good)
  WHERE r = 1),
fillable AS (SELECT dpRequestId FROM fetched_records UNION SELECT dpRequestId FROM calls_decoded),
attempts AS (SELECT dpRequestId, count(DISTINCT call_id) AS n FROM rpc_calls GROUP BY 1)
SELECT h.dpRequestId, h.dpRequestId IN (SELECT dpRequestId FROM fillable) AS filled,
       coalesce(a.n, 0)::BIGINT AS attempts
FROM holes h LEFT JOIN attempts a USING (dpRequestId)
