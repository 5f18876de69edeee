-- Newest offers of the nodes active on 2025-03-07 that no other of them beats.
WITH r AS (SELECT *, lower(trim(dproc)) AS node FROM dp_requests WHERE trim(dproc) <> ''),
active AS (SELECT DISTINCT node FROM r WHERE createdAt > 1741305600 AND createdAt < 1741392000),
o AS (SELECT r.* FROM r SEMI JOIN active USING (node) QUALIFY row_number() OVER (PARTITION BY node ORDER BY dpRequestId DESC) = 1)
SELECT node AS dproc, dpRequestId, cpuRequest, memoryRequest, storageRequest, bandwidthRequest, duration, minPrice
FROM o WHERE NOT EXISTS (
  SELECT 1 FROM o AS b
  WHERE b.cpuRequest >= o.cpuRequest AND b.memoryRequest >= o.memoryRequest AND b.storageRequest >= o.storageRequest
    AND b.bandwidthRequest >= o.bandwidthRequest AND b.duration >= o.duration AND b.minPrice <= o.minPrice
    AND (b.cpuRequest, b.memoryRequest, b.storageRequest, b.bandwidthRequest, b.duration, b.minPrice)
     <> (o.cpuRequest, o.memoryRequest, o.storageRequest, o.bandwidthRequest, o.duration, o.minPrice))
