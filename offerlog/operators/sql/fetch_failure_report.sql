-- Log indexes that no well-formed successful call fetched, with the latest call's outcome and error.
WITH c AS (SELECT DISTINCT ON (call_id) * FROM rpc_calls ORDER BY call_id),
w AS (
  SELECT dpRequestId, call_id, called_at, outcome,
         outcome = 'ok' AND coalesce(regexp_full_match(payload, '0x[0-9a-fA-F]{576}') AND (substr(substr(payload, 3, 64), 1, 24) = repeat('0', 24)) AND (substr(substr(payload, 67, 64), 1, 62) = repeat('0', 62)) AND (substr(substr(payload, 131, 64), 1, 62) = repeat('0', 62)) AND (substr(substr(payload, 195, 64), 1, 62) = repeat('0', 62)) AND (substr(substr(payload, 259, 64), 1, 62) = repeat('0', 62)) AND (substr(substr(payload, 387, 64), 1, 62) = repeat('0', 62)) AND (substr(substr(payload, 323, 64), 1, 60) = repeat('0', 60)) AND (substr(substr(payload, 451, 64), 1, 48) = repeat('0', 48) AND substr(substr(payload, 451, 64), 49, 1) IN ('0','1','2','3','4','5','6','7')) AND (substr(substr(payload, 515, 64), 1, 56) = repeat('0', 56)), false) AS fetched,
         CASE WHEN outcome = 'ok' THEN 'malformed payload' ELSE error_text END AS err
  FROM c),
agg AS (
  SELECT dpRequestId, count(*)::BIGINT AS attempts, bool_or(fetched) AS any_fetched,
         min(called_at) AS first_call, max(called_at) AS last_call
  FROM w GROUP BY dpRequestId),
latest AS (
  SELECT dpRequestId, outcome AS last_outcome, err AS last_error
  FROM (SELECT *, row_number() OVER (PARTITION BY dpRequestId ORDER BY called_at DESC, call_id DESC) AS r FROM w)
  WHERE r = 1)
SELECT a.dpRequestId, a.attempts, l.last_outcome, l.last_error, a.first_call, a.last_call
FROM agg a JOIN latest l USING (dpRequestId)
WHERE NOT a.any_fetched
