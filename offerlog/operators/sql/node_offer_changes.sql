-- Requests whose offer differs from the node's previous request by index.
WITH r AS (
  SELECT lower(trim(dproc)) AS dproc, dpRequestId, cpuRequest, memoryRequest, storageRequest, bandwidthRequest,
         duration, minPrice,
         lag(dpRequestId) OVER w AS p_id, lag(cpuRequest) OVER w AS p_cpu, lag(memoryRequest) OVER w AS p_mem,
         lag(storageRequest) OVER w AS p_sto, lag(bandwidthRequest) OVER w AS p_bw, lag(duration) OVER w AS p_dur,
         lag(minPrice) OVER w AS p_price
  FROM dp_requests WINDOW w AS (PARTITION BY lower(trim(dproc)) ORDER BY dpRequestId)
), c AS (
  SELECT dproc, dpRequestId, p_id AS prev_dpRequestId,
         concat_ws(',',
           CASE WHEN cpuRequest IS DISTINCT FROM p_cpu THEN 'cpuRequest' END,
           CASE WHEN memoryRequest IS DISTINCT FROM p_mem THEN 'memoryRequest' END,
           CASE WHEN storageRequest IS DISTINCT FROM p_sto THEN 'storageRequest' END,
           CASE WHEN bandwidthRequest IS DISTINCT FROM p_bw THEN 'bandwidthRequest' END,
           CASE WHEN duration IS DISTINCT FROM p_dur THEN 'duration' END,
           CASE WHEN minPrice IS DISTINCT FROM p_price THEN 'minPrice' END) AS changed
  FROM r WHERE p_id IS NOT NULL
)
SELECT * FROM c WHERE changed <> ''
