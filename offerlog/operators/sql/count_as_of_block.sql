-- Log length at each run's head block.
WITH r AS (SELECT run_id, coalesce(head_block, (SELECT max(block_number) FROM block_counts)) AS probe_block
           FROM sync_runs)
SELECT run_id, probe_block,
       coalesce((SELECT max(request_count) FROM block_counts b WHERE b.block_number <= r.probe_block), 0)::BIGINT
         AS request_count
FROM r
