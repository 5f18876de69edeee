-- Nodes last seen more than 7 days before 2025-03-08 00:00 UTC.
WITH stored AS (SELECT lower(trim(dproc)) AS dproc, max(createdAt) AS s FROM dp_requests GROUP BY 1),
old AS (SELECT lower(trim(dproc)) AS dproc, max(updated_at) AS o FROM dp_unique_requests GROUP BY 1),
seen AS (SELECT coalesce(stored.dproc, old.dproc) AS dproc, coalesce(s, o) AS last_seen
         FROM stored FULL OUTER JOIN old ON stored.dproc = old.dproc)
SELECT dproc, last_seen, CAST(floor((1741435200 - last_seen) / 86400) AS BIGINT) AS idle_days
FROM seen WHERE last_seen < 1741435200 - 7 * 86400
