-- Cold-start lookback block per run at 6.5 seconds per block.
WITH r AS (SELECT run_id, lookback_hours,
                  coalesce(head_block, (SELECT max(block_number) FROM block_counts)) AS head FROM sync_runs)
SELECT run_id, head, greatest(0, head - (lookback_hours * 36000) // 65)::BIGINT AS lookback_block FROM r
