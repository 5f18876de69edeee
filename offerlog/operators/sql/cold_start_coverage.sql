-- Active nodes that a run's first report would cover, for five lookback settings.
WITH firsts AS (
  SELECT dpRequestId, dproc, createdAt FROM fetched_records
  WHERE dpRequestId NOT IN (SELECT dpRequestId FROM dp_requests)
  QUALIFY row_number() OVER (PARTITION BY dpRequestId ORDER BY local_created_at, batch_id, dproc NULLS FIRST, cpuRequest NULLS FIRST, memoryRequest NULLS FIRST, storageRequest NULLS FIRST, bandwidthRequest NULLS FIRST, duration NULLS FIRST, minPrice NULLS FIRST, status NULLS FIRST, createdAt NULLS FIRST) = 1),
records AS (SELECT dpRequestId, lower(trim(coalesce(dproc, ''))) AS node, coalesce(createdAt, 0) AS t
            FROM (SELECT dpRequestId, dproc, createdAt FROM dp_requests UNION ALL FROM firsts)),
probes AS (
  SELECT run_id, hours, CAST(floor(epoch(started_at)) AS BIGINT) // 86400 * 86400 - 86400 AS s,
         coalesce(head_block, (SELECT max(block_number) FROM block_counts WHERE observed_at <= started_at), 0) AS head
  FROM sync_runs, (SELECT unnest([12, 24, 36, 48, 72]) AS hours)),
starts AS (
  SELECT *, coalesce((SELECT max(request_count) FROM block_counts WHERE block_number <= head), 0) AS length,
         coalesce((SELECT max(request_count) FROM block_counts WHERE block_number <= greatest(0, head - hours * 36000 // 65)), 0) AS first_index
  FROM probes),
newest AS (SELECT t // 86400 * 86400 AS s, node, max(dpRequestId) AS i FROM records WHERE t % 86400 <> 0 GROUP BY ALL)
SELECT run_id, hours, first_index, length - first_index AS to_fetch,
       count(*) FILTER (i >= first_index) AS reported_nodes, count(i) AS active_nodes
FROM starts LEFT JOIN newest USING (s) GROUP BY ALL
