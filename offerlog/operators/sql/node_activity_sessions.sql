-- Sessions per node split where consecutive requests are more than six hours apart.
WITH r AS (SELECT lower(trim(dproc)) AS dproc, createdAt FROM dp_requests WHERE createdAt <> 0),
f AS (SELECT *, CASE WHEN lag(createdAt) OVER w IS NULL OR createdAt - lag(createdAt) OVER w > 21600 THEN 1 ELSE 0 END
               AS s FROM r WINDOW w AS (PARTITION BY dproc ORDER BY createdAt)),
g AS (SELECT *, sum(s) OVER (PARTITION BY dproc ORDER BY createdAt, s DESC ROWS UNBOUNDED PRECEDING) AS k FROM f)
SELECT dproc, min(createdAt) AS session_start, max(createdAt) AS session_end, count(*)::BIGINT AS requests
FROM g GROUP BY dproc, k
