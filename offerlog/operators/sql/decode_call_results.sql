-- Decoded payloads of distinct successful calls, malformed ones flagged.
WITH ok AS (SELECT DISTINCT ON (call_id) * FROM rpc_calls WHERE outcome = 'ok' ORDER BY call_id),
decoded AS (
  SELECT call_id, dpRequestId, called_at, well_formed, CASE WHEN well_formed THEN '0x' || lower(substr(substr(payload, 3, 64), 25, 40)) END AS dproc,
         CASE WHEN well_formed THEN CAST(('0x' || substr(substr(payload, 67, 64), 49, 16))::UBIGINT AS INTEGER) END AS cpuRequest,
         CASE WHEN well_formed THEN CAST(('0x' || substr(substr(payload, 131, 64), 49, 16))::UBIGINT AS INTEGER) END AS memoryRequest,
         CASE WHEN well_formed THEN CAST(('0x' || substr(substr(payload, 195, 64), 49, 16))::UBIGINT AS INTEGER) END AS storageRequest,
         CASE WHEN well_formed THEN CAST(('0x' || substr(substr(payload, 259, 64), 49, 16))::UBIGINT AS INTEGER) END AS bandwidthRequest,
         CASE WHEN well_formed THEN CAST(('0x' || substr(substr(payload, 323, 64), 49, 16))::UBIGINT AS INTEGER) END AS duration,
         CASE WHEN well_formed THEN CAST(('0x' || substr(substr(payload, 387, 64), 49, 16))::UBIGINT AS INTEGER) END AS minPrice,
         CASE WHEN well_formed THEN CAST(('0x' || substr(substr(payload, 451, 64), 49, 16))::UBIGINT AS BIGINT) END AS status,
         CASE WHEN well_formed THEN CAST(('0x' || substr(substr(payload, 515, 64), 49, 16))::UBIGINT AS BIGINT) END AS createdAt
  FROM (SELECT *, coalesce(regexp_full_match(payload, '0x[0-9a-fA-F]{576}') AND (substr(substr(payload, 3, 64), 1, 24) = repeat('0', 24)) AND (substr(substr(payload, 67, 64), 1, 62) = repeat('0', 62)) AND (substr(substr(payload, 131, 64), 1, 62) = repeat('0', 62)) AND (substr(substr(payload, 195, 64), 1, 62) = repeat('0', 62)) AND (substr(substr(payload, 259, 64), 1, 62) = repeat('0', 62)) AND (substr(substr(payload, 387, 64), 1, 62) = repeat('0', 62)) AND (substr(substr(payload, 323, 64), 1, 60) = repeat('0', 60)) AND (substr(substr(payload, 451, 64), 1, 48) = repeat('0', 48) AND substr(substr(payload, 451, 64), 49, 1) IN ('0','1','2','3','4','5','6','7')) AND (substr(substr(payload, 515, 64), 1, 56) = repeat('0', 56)), false) AS well_formed FROM ok))
SELECT call_id, dpRequestId, well_formed, dproc, cpuRequest, memoryRequest, storageRequest, bandwidthRequest,
       duration, minPrice, status, createdAt FROM decoded
