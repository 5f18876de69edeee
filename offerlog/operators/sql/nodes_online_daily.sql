-- Per day, the largest and the mean number of nodes online at once, sessions ending after six hours without a request.
WITH r AS (SELECT lower(trim(dproc)) AS node, createdAt AS t FROM dp_requests WHERE createdAt <> 0),
f AS (SELECT *, CASE WHEN t - lag(t) OVER w <= 21600 THEN 0 ELSE 1 END AS s FROM r WINDOW w AS (PARTITION BY node ORDER BY t)),
g AS (SELECT *, sum(s) OVER (PARTITION BY node ORDER BY t, s DESC ROWS UNBOUNDED PRECEDING) AS k FROM f),
sessions AS (SELECT min(t) AS a, max(t) AS b FROM g GROUP BY node, k),
days AS (SELECT a, b, unnest(generate_series(a // 86400, b // 86400)) AS d FROM sessions),
parts AS (SELECT d, greatest(a, d * 86400) AS a, least(b, d * 86400 + 86399) AS b FROM days),
starts AS (SELECT DISTINCT d, a AS t FROM parts),
counts AS (SELECT starts.d, t, count(*) AS n FROM starts JOIN parts ON starts.d = parts.d AND t BETWEEN a AND b GROUP BY ALL),
peaks AS (SELECT d, n, t FROM counts QUALIFY row_number() OVER (PARTITION BY d ORDER BY n DESC, t) = 1),
means AS (SELECT d, sum(b - a + 1) / 86400 AS mean FROM parts GROUP BY d)
SELECT CAST(DATE '1970-01-01' + CAST(d AS INTEGER) AS DATE) AS day, n AS peak_nodes, t AS peak_at, mean AS mean_nodes FROM peaks JOIN means USING (d)
