-- Stored status against the latest delivered status.
WITH latest AS (
  SELECT dpRequestId, arg_max(status, (local_created_at, batch_id, status)) AS latest_status
  FROM fetched_records WHERE status IS NOT NULL GROUP BY dpRequestId),
d AS (SELECT dpRequestId, count(*) AS deliveries FROM fetched_records GROUP BY dpRequestId)
SELECT s.dpRequestId, s.status AS stored_status, l.latest_status, d.deliveries::BIGINT AS deliveries
FROM dp_requests s JOIN latest l USING (dpRequestId) JOIN d USING (dpRequestId)
WHERE s.status <> l.latest_status
