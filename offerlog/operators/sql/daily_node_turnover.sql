-- Nodes that joined, returned, stayed and are gone, for every UTC day of the store's span.
WITH r AS (SELECT DISTINCT lower(trim(dproc)) AS node, CAST(DATE '1970-01-01' + CAST(floor(createdAt / 86400) AS INTEGER) AS DATE) AS day FROM dp_requests WHERE createdAt % 86400 <> 0),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM r),
firsts AS (SELECT node, min(day) AS first_day FROM r GROUP BY node),
today AS (SELECT r.day, r.node, f.first_day, y.node IS NOT NULL AS yesterday FROM r JOIN firsts f USING (node) LEFT JOIN r y ON y.node = r.node AND y.day = r.day - 1),
lost AS (SELECT CAST(r.day + 1 AS DATE) AS day, count(*) AS gone FROM r LEFT JOIN r t ON t.node = r.node AND t.day = r.day + 1 WHERE t.node IS NULL GROUP BY 1)
SELECT d.day, count(*) FILTER (t.first_day = d.day)::BIGINT AS joined, count(*) FILTER (t.first_day < d.day AND NOT t.yesterday)::BIGINT AS returned,
       count(*) FILTER (t.yesterday)::BIGINT AS stayed, coalesce(any_value(l.gone), 0)::BIGINT AS gone
FROM days d LEFT JOIN today t ON t.day = d.day LEFT JOIN lost l ON l.day = d.day GROUP BY d.day
