-- Total known nodes and the nodes active on 2025-03-07 UTC.
SELECT
  (SELECT count(DISTINCT a) FROM (SELECT lower(trim(dproc)) AS a FROM dp_requests
                                  UNION ALL SELECT lower(trim(dproc)) FROM dp_unique_requests))::BIGINT AS total_nodes,
  (SELECT count(DISTINCT lower(trim(dproc))) FROM dp_requests WHERE createdAt > 1741305600 AND createdAt < 1741392000)::BIGINT AS active_nodes
