-- Old summary against one recomputed from the store, per address.
WITH new AS (SELECT lower(trim(dproc)) AS dproc, count(*) AS c, max(createdAt) AS u, max(dpRequestId) AS m
             FROM dp_requests GROUP BY 1),
old AS (SELECT lower(trim(dproc)) AS dproc, max(nodes_count) AS c, max(updated_at) AS u, max(dpRequestId) AS m
        FROM dp_unique_requests GROUP BY 1)
SELECT coalesce(new.dproc, old.dproc) AS dproc,
       CASE WHEN old.dproc IS NULL THEN 'new' WHEN new.dproc IS NULL THEN 'retired'
            WHEN new.c IS DISTINCT FROM old.c OR new.u IS DISTINCT FROM old.u OR new.m IS DISTINCT FROM old.m
            THEN 'stale' ELSE 'current' END AS state,
       old.c::BIGINT AS old_count, new.c::BIGINT AS new_count
FROM new FULL OUTER JOIN old ON new.dproc = old.dproc
