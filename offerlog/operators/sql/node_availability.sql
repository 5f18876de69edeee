-- Activity of each node on the 30 full UTC days before 2025-03-08.
WITH r AS (SELECT DISTINCT lower(trim(dproc)) AS dproc, CAST(floor(createdAt / 86400) AS BIGINT) - (1741435200 // 86400 - 30) AS n FROM dp_requests WHERE createdAt % 86400 <> 0),
seen AS (SELECT dproc, greatest(min(n), 0) AS start FROM r GROUP BY dproc HAVING count(*) FILTER (n BETWEEN 0 AND 29) > 0),
marks AS (SELECT dproc, n FROM r WHERE n BETWEEN 0 AND 29 UNION SELECT dproc, start - 1 FROM seen UNION SELECT dproc, 30 FROM seen),
gaps AS (SELECT dproc, lead(n) OVER (PARTITION BY dproc ORDER BY n) - n - 1 AS gap FROM marks),
longest AS (SELECT dproc, max(gap) AS gap FROM gaps GROUP BY dproc)
SELECT s.dproc, (30 - s.start)::BIGINT AS observed_days, a.days::BIGINT AS active_days, l.gap::BIGINT AS longest_absence, a.days::DOUBLE / (30 - s.start) AS availability
FROM seen s JOIN longest l USING (dproc) JOIN (SELECT dproc, count(*) AS days FROM r WHERE n BETWEEN 0 AND 29 GROUP BY dproc) a USING (dproc)
