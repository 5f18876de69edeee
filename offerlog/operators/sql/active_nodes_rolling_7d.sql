-- Distinct nodes in the seven days ending with each UTC day, and on the day.
WITH r AS (SELECT DISTINCT lower(trim(dproc)) AS node, CAST(DATE '1970-01-01' + CAST(floor(createdAt / 86400) AS INTEGER) AS DATE) AS day FROM dp_requests WHERE createdAt <> 0),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM r)
SELECT d.day,
       (SELECT count(DISTINCT node) FROM r WHERE r.day BETWEEN d.day - 6 AND d.day)::BIGINT AS active_7d,
       (SELECT count(DISTINCT node) FROM r WHERE r.day = d.day)::BIGINT AS active_1d
FROM days d
