-- Final outcome and attempts per requested index.
WITH c AS (SELECT DISTINCT call_id, dpRequestId, outcome, called_at FROM rpc_calls)
SELECT dpRequestId, count(*)::BIGINT AS attempts, count(*) FILTER (WHERE outcome = 'aborted')::BIGINT AS aborted,
       CASE WHEN bool_or(outcome = 'ok') THEN 'ok' WHEN bool_or(outcome = 'error') THEN 'error' ELSE 'failed' END
         AS outcome,
       min(called_at) AS first_call, max(called_at) AS last_call
FROM c GROUP BY dpRequestId
