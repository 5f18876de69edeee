-- Observed counts below a count already seen at an earlier block.
WITH p AS (SELECT DISTINCT block_number, request_count FROM block_counts),
m AS (SELECT a.block_number, a.request_count,
             (SELECT max(b.request_count) FROM p b WHERE b.block_number < a.block_number) AS max_earlier_count
      FROM p a)
SELECT * FROM m WHERE max_earlier_count > request_count
