-- Least-squares seconds per block over distinct observations.
WITH p AS (SELECT DISTINCT block_number, epoch(observed_at) AS t FROM block_counts)
SELECT count(*)::BIGINT AS observations, regr_slope(t, block_number) AS seconds_per_block,
       min(block_number) AS first_block, max(block_number) AS last_block FROM p
