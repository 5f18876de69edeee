-- Whole-percent progress per run against the log length at its head.
WITH st AS (SELECT CASE WHEN count(*) = 0 THEN 0 ELSE greatest(count(*), max(dpRequestId)) END AS cur FROM dp_requests),
r AS (SELECT run_id, coalesce(head_block, (SELECT max(block_number) FROM block_counts)) AS probe FROM sync_runs),
c AS (SELECT run_id, coalesce((SELECT max(request_count) FROM block_counts b WHERE b.block_number <= r.probe), 0)
                 AS source_count FROM r)
SELECT run_id, source_count::BIGINT AS source_count, cur::BIGINT AS cur,
       (CASE WHEN source_count = 0 OR cur = 0 THEN 0
             WHEN source_count - cur >= 1000 THEN greatest((100 * cur + source_count - 1) // source_count - 1, 0)
             ELSE (100 * cur + source_count - 1) // source_count END)::BIGINT AS pct
FROM c, st
