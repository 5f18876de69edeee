-- Batches applied in order: rows, ids added, store size and largest index after each.
WITH st AS (SELECT count(*) AS n, max(dpRequestId) AS m FROM dp_requests),
firsts AS (SELECT dpRequestId, min(batch_id) AS b FROM fetched_records
           WHERE dpRequestId NOT IN (SELECT dpRequestId FROM dp_requests) GROUP BY 1),
per AS (SELECT f.batch_id, count(*) AS rows FROM fetched_records f GROUP BY 1),
adds AS (SELECT b AS batch_id, count(*) AS added, max(dpRequestId) AS top FROM firsts GROUP BY 1),
joined AS (SELECT per.batch_id, per.rows, coalesce(adds.added, 0) AS added, adds.top FROM per LEFT JOIN adds USING (batch_id))
SELECT batch_id, rows::BIGINT AS rows, added::BIGINT AS added,
       ((SELECT n FROM st) + sum(added) OVER (ORDER BY batch_id))::BIGINT AS stored_after,
       greatest((SELECT m FROM st), max(top) OVER (ORDER BY batch_id)) AS max_after
FROM joined
