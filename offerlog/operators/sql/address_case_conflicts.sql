-- Addresses stored under two or more exact spellings.
SELECT lower(trim(dproc)) AS dproc, count(DISTINCT dproc)::BIGINT AS spellings, count(*)::BIGINT AS requests
FROM dp_requests GROUP BY 1 HAVING count(DISTINCT dproc) >= 2
