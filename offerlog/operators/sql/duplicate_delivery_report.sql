-- Indexes delivered more than once and whether the copies differ.
SELECT dpRequestId, count(*)::BIGINT AS deliveries, count(DISTINCT batch_id)::BIGINT AS batches,
       count(DISTINCT row(dproc, cpuRequest, memoryRequest, storageRequest, bandwidthRequest, duration, minPrice,
                          status, createdAt))::BIGINT AS versions
FROM fetched_records GROUP BY dpRequestId HAVING count(*) >= 2
