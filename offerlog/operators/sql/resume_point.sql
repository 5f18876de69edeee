-- Fetch start and gap floor of each run.
WITH st AS (SELECT count(*) AS n, min(dpRequestId) AS lo, max(dpRequestId) AS hi FROM dp_requests),
r AS (SELECT run_id, from_zero,
             greatest(0, coalesce(head_block, (SELECT max(block_number) FROM block_counts))
                         - (lookback_hours * 36000) // 65) AS lookback_block
      FROM sync_runs),
c AS (SELECT r.*, coalesce((SELECT max(request_count) FROM block_counts b WHERE b.block_number <= r.lookback_block), 0)
                 AS at_lookback FROM r)
SELECT run_id, lookback_block::BIGINT AS lookback_block,
       (CASE WHEN st.n > 0 THEN st.hi WHEN from_zero THEN 0 ELSE at_lookback END)::BIGINT AS start_id,
       (CASE WHEN from_zero THEN 0 WHEN st.n > 0 THEN st.lo ELSE at_lookback END)::BIGINT AS gap_floor
FROM c, st
