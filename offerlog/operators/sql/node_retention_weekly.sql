-- Weekly cohorts by first activity and their activity in later weeks.
WITH w AS (SELECT DISTINCT lower(trim(dproc)) AS node, CAST(floor((createdAt - 1738368000) / 604800) AS BIGINT) AS week
           FROM dp_requests WHERE createdAt <> 0),
c AS (SELECT node, min(week) AS cohort FROM w GROUP BY node),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT c.cohort, w.week - c.cohort AS week_offset, s.cohort_size::BIGINT AS cohort_size, count(*)::BIGINT AS active
FROM w JOIN c USING (node) JOIN sizes s USING (cohort)
GROUP BY c.cohort, w.week - c.cohort, s.cohort_size
