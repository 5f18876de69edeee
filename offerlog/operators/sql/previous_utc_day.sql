-- UTC midnights bounding the day before each run's start.
WITH t AS (SELECT run_id, CAST(floor(epoch(started_at)) AS BIGINT) AS t FROM sync_runs)
SELECT run_id, t - t % 86400 - 86400 AS day_start, t - t % 86400 AS day_end FROM t
