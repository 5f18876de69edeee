-- Distinct normalised addresses of the store and the older summary.
SELECT count(DISTINCT a)::BIGINT AS total_nodes
FROM (SELECT lower(trim(dproc)) AS a FROM dp_requests
      UNION ALL SELECT lower(trim(dproc)) FROM dp_unique_requests)
