-- Stored rows that break a store rule, one row per rule.
WITH r AS (SELECT *, count(*) OVER (PARTITION BY dpRequestId) AS copies, trim(dproc) AS a FROM dp_requests)
SELECT id, 'id_mismatch' AS rule, printf('id %d, dpRequestId %d', id, dpRequestId) AS detail
  FROM r WHERE id IS DISTINCT FROM dpRequestId + 1
UNION ALL SELECT id, 'duplicate_index', printf('dpRequestId %d stored %d times', dpRequestId, copies) FROM r WHERE copies > 1
UNION ALL SELECT id, 'empty_address', 'address is empty' FROM r WHERE a = ''
UNION ALL SELECT id, 'bad_address', 'address ' || dproc FROM r WHERE a <> '' AND NOT regexp_full_match(a, '0x[0-9a-fA-F]{40}')
UNION ALL SELECT id, 'zero_time', 'createdAt is 0' FROM r WHERE createdAt = 0
UNION ALL SELECT id, 'over_range', printf('duration %d, status %d, createdAt %d', duration, status, createdAt) FROM r
  WHERE cpuRequest > 255 OR memoryRequest > 255 OR storageRequest > 255 OR bandwidthRequest > 255 OR duration > 255
     OR minPrice > 255 OR status > 255 OR createdAt > 2147483647
UNION ALL SELECT id, 'ingest_before_event', printf('stored %d before event %d', local_created_at, createdAt) FROM r
  WHERE createdAt > 0 AND local_created_at < createdAt
